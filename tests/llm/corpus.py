"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row_key shingles lot row count site kept score shard length document coverage n_removed_lines "
    "secrets a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu än".split()
_FUNCTION_WORDS = "the of and to in a is".split()


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words whose 5-grams are almost certainly unique."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if n % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for n in range(count)
    ]


def prose(seed: int, count: int = 120) -> str:
    """Generate a text of ``count`` words, split into twelve-word sentences."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[n : n + 12]).capitalize() + "." for n in range(0, count, 12)
    )


EDGE_CASE_ROWS = [
    (9001, None, "odd"),
    (9002, "", None),
    (9003, " \t\r\n\v\f ", "odd"),
    (9004, "one", ""),
    (9005, "İǅß ΟΔΟΣ é a\xa0b c \x00 \x1c 漢字 \N{TOOTH} <|endoftext|> it's", "odd"),
    (9006, prose(9006), "odd"),
    (9006, prose(9006), "odd"),
    (9007, prose(9007, 40), "odd"),
    (9007, prose(9008, 60), "odd"),
    (None, prose(9009), None),
    (None, None, None),
    (-(2**63), prose(9010, 200_000), "odd"),
]


def documents(spark, rows):
    """Create a three-partition DataFrame from ``(doc_id, text[, source])`` rows."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def make_adversarial_corpus(spark, rows=()):
    """Create a corpus of ``rows`` and :data:`EDGE_CASE_ROWS` with :data:`CONFLICTING_COLUMNS`."""
    extra_cols = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return documents(spark, [*rows, *EDGE_CASE_ROWS]).selectExpr("*", *extra_cols)
