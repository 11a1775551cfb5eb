"""Helpers for testing with small synthetic corpora."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

from tillroll.sources.scratch import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

_SYLLABLES = "ba de ki lo mu na pé ri so tü va ze".split()


def generate_text(seed, num_words):
    """Generate a text of ``num_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, texts, first_id=0):
    """Create a documents DataFrame from the texts, with sequential ids and a single source."""
    return create_small_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts, first_id)],
        DOCUMENTS_SCHEMA,
    )


def run_concurrently(spark, jobs):
    """Run the jobs concurrently, passing each a new Spark session. Return the completed futures by job name."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(job, spark.newSession()) for name, job in jobs.items()
        }


def collect_ordered_by_id(df, *columns):
    """Collect the columns in ``doc_id`` order as tuples, or as scalars if only one column is given."""
    rows = [
        row[1:]
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]
