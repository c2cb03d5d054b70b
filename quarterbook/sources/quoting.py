"""Find record boundaries in an arbitrary byte segment of a quoted CSV file.

A quote opens a field only at the field's start, and a doubled quote inside one is an escaped quote.
An even-length run of quotes therefore leaves the quote state unchanged. An odd-length run, called a
*mark* here, toggles the state if it follows a separator or a line feed. Anywhere else it resets the
state to unquoted: it either closes a field or is literal text.

Each segment thus preserves, toggles or resets its initial state. This transition can be computed
without knowing that state, and composing the transitions gives every segment's actual state.
"""

import numpy as np

_LINE_FEED, _RETURN, _QUOTE = b'\n\r"'


class ByteSegment:
    """A CSV segment whose boundaries never separate a run of quotes from the preceding byte.

    Each line feed starts a line. ``lookahead`` holds the next two bytes, or fewer at end of file.
    """

    def __init__(self, text: bytes, separator: bytes, lookahead: bytes = b""):
        chars = np.frombuffer(b"".join([text, lookahead, b"\0\0"]), np.uint8)
        self.line_starts = starts = np.flatnonzero(chars[: len(text)] == _LINE_FEED) + 1
        is_blank = chars[starts + (chars[starts] == _RETURN)] == _LINE_FEED
        self._has_text = ~is_blank & (starts < len(text) + len(lookahead))

        quotes = np.flatnonzero(chars[: len(text)] == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        mark_offsets = quotes[
            run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]
        ]
        self._toggles = np.isin(chars[mark_offsets - 1], [ord(separator), _LINE_FEED])
        self._marks_before_line = np.searchsorted(mark_offsets, starts)

    @property
    def has_marks(self) -> bool:
        """Whether a quoted field could open or close in this segment."""
        return len(self._toggles) > 0

    @property
    def resets(self) -> bool:
        """Whether the final quote state is independent of the initial state."""
        return not self._toggles.all()

    @property
    def ends_quoted(self) -> bool:
        """Whether the segment ends inside quotes, assuming it starts outside them."""
        return bool(self._states(False)[-1])

    def _states(self, starts_quoted: bool) -> np.ndarray:
        """Return the quote state (True inside quotes) at the start and after each mark."""
        toggle_counts = np.cumsum(np.r_[starts_quoted, self._toggles])
        counts_at_last_reset = np.maximum.accumulate(
            toggle_counts * np.r_[False, ~self._toggles]
        )
        return (toggle_counts - counts_at_last_reset) % 2 == 1

    def free_lines(self, starts_quoted: bool, is_final: bool) -> np.ndarray:
        """Return the 0-based indices of the lines that begin outside quotes.

        ``is_final`` means the file has no later mark. An open field is then unterminated, so its
        opening quote is treated as literal text.
        """
        states = self._states(starts_quoted)
        states[-1] &= not is_final
        return np.flatnonzero(~states[self._marks_before_line])

    def records_among(self, line_indices: np.ndarray) -> np.ndarray:
        """Filter :meth:`free_lines` output to the lines that begin a record, i.e. are not empty."""
        return line_indices[self._has_text[line_indices]]
