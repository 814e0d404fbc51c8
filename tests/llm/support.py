"""Small synthetic corpora and reference implementations of the corpus operators."""

import os
import random
import re
import string
from collections.abc import Iterable
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from xxhash import xxh64_digest

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document row keeper copies copy size item origin position positions fingerprint score block "
    "partition slice count offset ids features quality stays host path rule part _route a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo ñe ül".split()

    def generate_word() -> str:
        stem = "".join(
            rng.choices(syllables, range(10, 0, -1), k=rng.choice((1, 2, 3, 4)))
        )
        return stem + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip().capitalize()


def generate_junk_text(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    tokens = words(generate_prose(seed))
    variants = (
        [f"{w.upper()}!!" for w in tokens],
        [f"{w}$$$" for w in tokens],
        tokens[:1] * len(tokens),
    )
    return " ".join(variants[seed % 3])


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "  two\u00a0words\x1c apart \n"),
    (6, "ÄÖ İ ß 漢字 😀 <|endoftext|> it's   they'll\n\n\n1234 \x00 \u2003x \u0085y  "),
    (7, generate_prose(7)),
    (7, generate_prose(7)),
    (8, generate_prose(8)),
    (8, generate_prose(80)),
    (None, generate_prose(7)),
    (None, generate_prose(9)),
    (-(2**62), generate_prose(10)),
    (2**62, generate_prose(11, 30_000)),
    (12, "x" * 20_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes all `CONFLICTING_COLUMNS`."""
    schema = f"doc_id BIGINT, text STRING{extra_schema}"
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, length: int) -> list[str]:
    tokens = [word.translate(_LOWER) for word in words(text)]
    starts = range(max(len(tokens) - length + 1, 1)) if tokens else []
    return [" ".join(tokens[start : start + length]) for start in starts]


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file}")


def token_ids(
    text: str | None, eos_id: int, file: str = "byte_bpe_50k.json"
) -> list[int]:
    return [*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def by_id(row: tuple) -> tuple:
    """Return a document's sort key: its id (nulls last), then the signed XXH64 of its text."""
    text_hash = xxh64_digest((row[1] or "").encode(), seed=42)
    return row[0] is None, row[0] or 0, int.from_bytes(text_hash, signed=True)


def reference_connected_components(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, int]:
    """Map each unsigned fingerprint to the minimum of its connected component, by brute force."""
    unvisited = np.array(sorted(set(fingerprints)), np.uint64)
    component_ids = {}
    while len(unvisited):
        component = [unvisited[0]]
        for node in component:
            is_neighbour = np.bitwise_count(unvisited ^ node) <= max_distance
            component += list(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        component_ids |= dict.fromkeys(map(int, component), int(component[0]))
    return component_ids


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(query))


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the document texts in `data_dir`, keyed by id in ascending order."""
    table = run_corpus_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir
    )
    return dict(zip(*table.to_pydict().values(), strict=True))
