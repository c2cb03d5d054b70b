"""CSV hand-off files passed between pipeline stages: ``;``-separated UTF-8 with decimal points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterbook import schemas
from quarterbook.sources.csv_files import CsvColumns

SEPARATOR = ";"


@dataclass(frozen=True)
class HandoffFormat:
    """A hand-off file's name, its header line and the schema the headers map to."""

    name: str
    header: str
    schema: schemas.Schema

    @property
    def headers(self) -> list[str]:
        """The header of each column, in order."""
        return self.header.split(SEPARATOR)

    @property
    def columns(self) -> CsvColumns:
        """Header patterns for reading an externally produced file. All columns are required."""
        headers = dict(zip(self.schema, self.headers))
        return CsvColumns(
            {name: [f"^{text.lower()}$"] for name, text in headers.items()}, headers
        )

    @property
    def csv_folder(self) -> str:
        """The job output subfolder for the CSV export."""
        return f"{self.name}_csv"

    @property
    def zip_folder(self) -> str:
        """The job output subfolder for the ZIP export."""
        return f"{self.name}_zip"


EXPENSES_CSV = HandoffFormat(
    "expenses", "CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas", schemas.EXPENSES
)
SUMMARY_CSV = HandoffFormat(
    "summary",
    "RazaoSocial;UF;ValorTotal;MediaPorTrimestre;DesvioPadraoDespesas",
    schemas.SUMMARY,
)


def read_handoff(
    spark: SparkSession, path: object, handoff: HandoffFormat
) -> DataFrame:
    """Read a hand-off folder written by one of this project's jobs, using its declared schema.

    Empty fields are null. The read fails on a header or type mismatch.
    """
    df = spark.read.csv(
        str(path),
        schema=schemas.to_ddl(dict(zip(handoff.headers, handoff.schema.values()))),
        sep=SEPARATOR,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    return df.toDF(*handoff.schema)
