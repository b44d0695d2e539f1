"""Small corpora for the LLM tests. All clean, low-quality and toxic text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

LABELS = "doc_id long, quality int, toxic int"
# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "document fingerprint first group ids label length row salt score a.b".split()
)
_SYLLABLES = "ba ko mi tu re sha lon vé gri pa nu zel o fi dra wü".split()
_COMMON_WORDS = "the a is of and to".split()


def make_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)

    def make_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(make_word() for _ in range(num_words))


def replace_words(text: str, seed: int, num_words: int) -> str:
    """Replace ``num_words`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_words):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def junk(seed: int) -> str:
    words = make_prose(seed, 120).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 120)][
        seed % 3
    ]


def make_toxic_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = make_prose(seed, num_words).split()
    for index in rng.sample(range(num_words), num_words // 40):
        words[index] = rng.choice(["Nitwit", "nitwits", "dunce!", "blockhead"])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "one"),
    (9005, make_prose(9005, 30)),
    (9005, make_prose(9005, 30)),
    (9006, make_prose(9006, 30)),
    (9006, make_prose(9007, 30)),
    (None, make_prose(9008, 30)),
    (None, None),
    (-(2**63), "Ünï 😀 漢字\x00 ß İ"),
    (2**63 - 1, make_prose(9009, 100_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns whose names collide with those the operators use."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def expected_component_ids(rows: list[tuple], are_linked) -> list[int | None]:
    """Return the minimum id in the connected component of each (id, value) row, computed by brute force."""
    components = [{i} for i in range(len(rows))]
    for i, (_, value) in enumerate(rows):
        for j in range(i):
            if components[i] is not components[j] and are_linked(value, rows[j][1]):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
