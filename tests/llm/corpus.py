"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "block",
        "count",
        "content",
        "digest",
        "form",
        "key",
        "line",
        "lines",
        "mentions",
        "original",
        "payload",
    ),
    *("row", "site", "size", "steps", "stratum", "text_hash", "n_words", "a.b"),
    *(
        "_boilerplate",
        "_hits",
        "_languages",
        "_origin",
        "_other_doc_id",
        "_outcome",
        "_place",
        "_row_number",
    ),
    *("_salt", "_site", "_text_hash"),
)


def table(spark, ddl, rows):
    """A DataFrame from tuples and a schema such as ``"doc_id long, text string"``."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def preserves_clashing_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def read_sample_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """A seeded generator of reproducible random text."""

    def words(self, count):
        return [
            "".join(self.choices(string.ascii_lowercase, k=self.randint(3, 8)))
            for _ in range(count)
        ]

    def prose(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + self.randrange(2)] = self.words(self.randrange(2))
        return " ".join(words)
