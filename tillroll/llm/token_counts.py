"""Compute exact corpus token counts from a histogram of encoded document lengths.

A corpus of T tokens has at most sqrt(2 T) + 1 distinct lengths. The histogram, unlike the documents, is
therefore small enough to aggregate in an unpartitioned window.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import text_bytes
from tillroll.settings import BROADCAST_LIMIT_BYTES, SettingError

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Matching whitespace in blocks first gives the
# same splits and prevents a regex stack overflow on runs of millions of whitespace characters.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, excluding special tokens.

    The vocabulary is a ``.tiktoken``, ``.json`` (tokenizers) or ``.model`` (SentencePiece) file on the machine
    that starts the job. Null or empty text has 0 tokens. Special token strings are encoded as ordinary text.
    """
    path = Path(vocabulary_file)
    if path.suffix not in _ENCODER_LOADERS:
        raise SettingError(f"{path.name} is none of {', '.join(_ENCODER_LOADERS)}")
    if path.stat().st_size > BROADCAST_LIMIT_BYTES.default:
        raise SettingError(f"{path.name} is too large to be sent to every executor")
    load_encoder = _ENCODER_LOADERS[path.suffix]
    vocabulary = path.read_bytes()

    @F.arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(vocabulary)
        for texts in batches:
            yield pa.array(
                [len(encode(text.as_py().decode(errors="replace"))) for text in texts],
                pa.int64(),
            )

    return docs.withColumn("n_tokens", encoded_length(text_bytes()))


def length_histogram(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with truncation statistics for that context length.

    ``n_docs`` counts documents of this length, and ``longer_docs`` and ``longer_tokens`` count longer documents and
    their tokens. ``truncated_tokens`` is how many of the ``total_tokens`` remain after truncating to this length.
    ``quantile`` is the fraction of ``total_docs`` that fit without truncation. Duplicate rows are counted
    separately. Empty input returns no rows.
    """
    length_counts = (
        count_tokens(docs.select("text"), vocabulary_file)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )
    longest_first = Window.orderBy(F.desc("n_tokens"))
    longer_window = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    token_count = F.col("n_tokens") * F.col("n_docs")
    with_totals = length_counts.withColumns(
        {
            "longer_docs": F.zeroifnull(F.sum("n_docs").over(longer_window)),
            "longer_tokens": F.zeroifnull(F.sum(token_count).over(longer_window)),
            "total_docs": F.sum("n_docs").over(full_window),
            "total_tokens": F.sum(token_count).over(full_window),
        }
    )
    dropped_tokens = F.col("longer_tokens") - F.col("longer_docs") * F.col("n_tokens")
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")
    return with_totals.withColumns(
        {
            "truncated_tokens": F.col("total_tokens") - dropped_tokens,
            "quantile": cumulative_docs / F.col("total_docs"),
        }
    )


def truncation_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``longer_docs``) and retained tokens (``truncated_tokens``) per ``context_limit``."""
    agg_exprs = []
    for limit in context_limits:
        exceeds_limit = F.col("n_tokens") > limit
        longer_docs = F.zeroifnull(
            F.max(F.when(exceeds_limit, F.col("longer_docs") + F.col("n_docs")))
        )
        untruncated_doc_tokens = F.zeroifnull(
            F.max(
                F.when(~exceeds_limit, F.col("total_tokens") - F.col("longer_tokens"))
            )
        )
        retained_tokens = (untruncated_doc_tokens + longer_docs * limit).alias(
            "truncated_tokens"
        )
        agg_exprs.append(
            F.struct(
                F.lit(limit).cast("long").alias("context_limit"),
                longer_docs.alias("longer_docs"),
                retained_tokens,
            )
        )
    return histogram.agg(F.array(*agg_exprs).alias("answers")).select(
        F.inline("answers")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each fraction (``share``) of the documents, or null for empty input."""
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")
    agg_exprs = []
    for probability in probabilities:
        numerator, denominator = (
            Fraction(probability).limit_denominator().as_integer_ratio()
        )
        length = F.min(
            F.when(
                cumulative_docs * denominator >= F.col("total_docs") * numerator,
                F.col("n_tokens"),
            )
        )
        agg_exprs.append(
            F.struct(F.lit(float(probability)).alias("share"), length.alias("n_tokens"))
        )
    return histogram.agg(F.array(*agg_exprs).alias("answers")).select(
        F.inline("answers")
    )


def _load_tiktoken_encoder(vocabulary: bytes) -> Callable[[str], Sequence]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _load_huggingface_encoder(vocabulary: bytes) -> Callable[[str], Sequence]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def _load_sentencepiece_encoder(vocabulary: bytes) -> Callable[[str], Sequence]:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=vocabulary).encode


# Each loader imports its library lazily, so that only the one in use has to be installed.
_ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}
