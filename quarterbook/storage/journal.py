"""Journals of numbered JSON files that track table versions, completed stages and run metrics."""

import json
import logging
from collections.abc import Callable

from quarterbook.errors import ConcurrentWriteError
from quarterbook.storage.files import Location, unique_name

log = logging.getLogger(__name__)


class Journal:
    """An append-only log of small records, each committed atomically by a rename.

    A journal supports one writer at a time. A write fails if its entry number already exists.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def _entry(self, entry_no: int) -> Location:
        return self.folder / f"{entry_no:010d}.json"

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty.

        Numbers are contiguous, so a binary search avoids listing a long-running stream's entries.
        """
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._entry(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def latest(self) -> tuple[int, dict]:
        """Return the latest entry's number and content, or ``(0, {})`` if the journal is empty."""
        entry_no = self.last_number()
        return entry_no, (
            json.loads(self._entry(entry_no).read_text()) if entry_no else {}
        )

    def record(self, content: dict, after: int | None = None) -> None:
        """Append an entry. ``after`` is the number of the entry that the content is based on."""
        entry_no = (self.last_number() if after is None else after) + 1
        temp_file = self.folder / f"_{unique_name()}.draft"
        temp_file.write_text(json.dumps(content, default=str, ensure_ascii=False))
        try:
            temp_file.move_to(self._entry(entry_no))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder} already has entry {entry_no}"
            ) from error


def report_metrics(output: Location, job: str, **metrics: object) -> None:
    """Log a run's metrics and persist them to ``_reports/<job>`` in its output folder."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    Journal(output / "_reports" / job).record(metrics)


def read_latest_metrics(output: Location, job: str) -> dict:
    """Return the metrics of the job's latest run for this output folder."""
    return Journal(output / "_reports" / job).latest()[1]


class StageTracker:
    """Tracks a job's completed stages so that a restarted job can skip them.

    ``signature`` identifies the inputs and parameters. When it changes, the job starts over with
    a new ``attempt`` ID.
    """

    def __init__(self, output: Location, job: str, signature: str):
        self._journal = Journal(output / "_stages" / job)
        self._state = self._journal.latest()[1]
        if self._state.get("signature") != signature:
            self._state = {
                "signature": signature,
                "attempt": unique_name(),
                "finished": [],
            }
            self._journal.record(self._state)
        self.attempt = self._state["attempt"]

    def run(self, name: str, action: Callable[[], object]) -> None:
        """Run the stage unless it has completed. It must be idempotent, since it may be retried."""
        if name in self._state["finished"]:
            log.info("stage %s has already finished", name)
            return
        action()
        self._state["finished"].append(name)
        self._journal.record(self._state)
