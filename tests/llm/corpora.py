"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df
from ullage.llm.corpus import CORPUS_SCHEMAS

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh ly".split(),
    "de": "sch ein ung keit ü ö ä ß ver ge tz pf ach lich".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ая щи жд".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two  words",
    "É é İ ß 😀 \x00 no break 中文",
    "12 34 — !?",
    "a b c a b c a b c\nline\n\n \n \nline\nline \n#*$%&|<> line",
    "x" * 300_000,
]

# Column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "carried added score spans kept label size shard slot tokens weight block epoch draw budget "
    "node point tie band row_key text_hash leader root seed proposed overlaps payload _salt a.b"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate text in a synthetic language with a skewed word frequency distribution."""
    rng = Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate text corrupted in one of three ways, selected by ``seed``."""
    corrupt = [lambda word: f"{word.upper()}!!", "{} |".format, "{0} {0}".format][
        seed % 3
    ]
    return " ".join(map(corrupt, generate_text(seed, n_words).split()))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text, lang, source, n_chars) tuples.

    Omitted trailing fields default to null.
    """
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_df(spark, CORPUS_SCHEMAS["documents"], padded_rows).repartition(3)


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, a duplicate row, a null id and conflicting columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(100, generate_text(1, 80))] * 2,
        (None, generate_text(2, 80)),
    ]
    return with_conflicting_columns(create_documents_df(spark, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_pass_through(df: DataFrame, output_cols: Iterable[str]) -> None:
    """Assert that each extra column appears once and only those in ``output_cols`` are overwritten."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "theirs"} == set(
        output_cols
    ) & set(CONFLICTING_COLUMNS)
