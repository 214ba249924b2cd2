"""Small test corpora and brute-force reference helpers. All text is synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "node",
    "lines",
    "dropped",
    "score",
    "shard",
    "size",
    "count",
    "a.b",
]

# Null IDs, null and blank text, a duplicate row, and a duplicate ID with different text.
EDGE_CASE_DOCS = [
    (None, "a text without an id"),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-(2**63), "Ünï\x00códe İß 🎬 日本語"),
]


class TextGenerator:
    """Generate random text that is deterministic for a given seed."""

    def __init__(self, seed=0, n_words=3000):
        self.random = rng = random.Random(seed)
        letters = ascii_lowercase + "éü"
        self.vocabulary = [
            "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
        ]

    def words(self, count):
        return " ".join(self.random.choices(self.vocabulary, k=count))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.words(1)
        return " ".join(words)


def create_test_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame with up to three partitions and extra columns to test name collisions."""
    rows = spark.createDataFrame(rows, schema).coalesce(3)
    return rows.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def min_non_null_id(ids):
    return min((row_id for row_id in ids if row_id is not None), default=None)
