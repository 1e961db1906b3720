"""Text generation and corpus helpers for tests. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


class TextGenerator:
    """Generate synthetic text from a fixed vocabulary."""

    def __init__(self, seed: int, vocabulary: int = 3_000):
        self.random = random.Random(seed)
        generate_word = lambda: "".join(
            self.random.choices(_SYLLABLES, k=self.random.randint(2, 4))
        )
        self.vocabulary = [generate_word() for _ in range(vocabulary)]

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=num_words)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def prose(self, num_sentences: int) -> str:
        lengths = (self.random.randint(5, 14) for _ in range(num_sentences))
        return " ".join(self.text(length).capitalize() + "." for length in lengths)

    def altered(self, text: str, num_replacements: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_replacements):
            words[index] = self.text(1)
        return " ".join(words)

    def sprinkled(self, text: str, insertions: Iterable[str]) -> str:
        words = text.split()
        for insertion in insertions:
            words.insert(self.random.randrange(len(words)), insertion)
        return " ".join(words)


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
