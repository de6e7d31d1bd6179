"""Synthetic text and small DataFrame builders for the corpus operator tests."""

import random

import pyarrow as pa

_SYLLABLES = "an er th in on re ed ou nt ti es or ha ly ble ing tion ste mi ko zu pa é ü ñ".split()
_COMMON_WORDS = "the of and to a in is that it for".split()


def generate_text(seed, num_words):
    """Generate synthetic text that shares no long passage with text from a different seed."""
    rng = random.Random(seed)

    def generate_word():
        stem = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        return stem + rng.choices(["", ",", "."], [20, 1, 1])[0]

    return " ".join(generate_word() for _ in range(num_words))


def table(spark, rows, **column_types):
    """Create a DataFrame with three partitions from tuples, using the given Arrow column types."""
    columns = list(zip(*rows)) or [[]] * len(column_types)
    arrays = {
        name: pa.array(values, arrow_type)
        for (name, arrow_type), values in zip(column_types.items(), columns)
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def add_conflicting_columns(df, column_names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in column_names.split())
    )
