"""Language identification by compression.

Text compresses best with a dictionary of its own language.  A raw-content
zstandard dictionary is filled with sample text of each known language, every text
is encoded with each of them, and the smallest total wins.  A narrow margin over
the second best marks the answer as unreliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitwatch.llm.tables import read_table
from commitwatch.llm.training import in_fold

# Short matches tell languages apart in texts of a few words.
ENCODING = dict(min_match=4, strategy=zstandard.STRATEGY_GREEDY, search_log=4, hash_log=15, chain_log=15, window_log=17,
                write_content_size=False)
PIECE = 2048  # characters encoded at a time, so that the dictionary and not the text's own past decides
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def language_samples(docs: DataFrame, held_out, per_language: int, languages: int, length: int) -> DataFrame:
    """``lang, doc_id, text`` of at most ``per_language`` training documents for each of the commonest ``languages``.

    Documents are picked by a hash of their id.  Their number is bounded, so the ids are broadcast and
    no text is shuffled.  Each text begins at a place chosen by that hash, goes on from its start once it
    ends, and has ``length`` characters at most, so openings that many documents share don't fill the sample.
    """
    pool = docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("lang"))
    common = pool.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (pool.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
              .join(F.broadcast(common), "lang").select("doc_id", "lang").distinct())
    begin = F.pmod(F.xxhash64("doc_id", F.lit("begin")), F.greatest(F.length("text"), F.lit(1))).cast("int") + 1
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "lang", "doc_id", F.left(F.concat(F.substring("text", begin, F.length("text")), F.lit("\n"), "text"), F.lit(length)).alias("text"))


def dictionaries(rows: list[tuple[str, str | None]], size: int) -> dict[str, bytes]:
    """Dictionary content by language: equal shares of the sample texts, in lower case, ``size`` bytes at most."""
    texts: dict[str, list[str]] = {}
    for lang, text in rows:
        texts.setdefault(lang, []).append((text or "").lower())
    out = {}
    for lang, samples in sorted(texts.items()):
        share = max(size // len(samples), 64)
        out[lang] = b"\n".join(t.encode()[:share] for t in samples)[:size]
    return out


def encoded_sizes(text: str, encoders: list[zstandard.ZstdCompressor]) -> list[int]:
    """Encoded size of the whole text with each dictionary."""
    pieces = [text[i:i + PIECE].lower().encode() for i in range(0, len(text), PIECE)]
    return [sum(len(encoder.compress(piece)) for piece in pieces) for encoder in encoders]


def detect_language(docs: DataFrame, folds: int = 4, fold: int = 2, per_language: int = 200,
                    languages: int = 500, dictionary_bytes: int = 32 << 10, margin: float = 0.02) -> DataFrame:
    """Predict each text's language: ``doc_id, held_out, lang_pred, score, reliable`` per row.

    Dictionaries hold text of at most ``per_language`` documents for each of the ``languages`` that most
    documents have as their ``lang``, none of them from the held-out ``fold``.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no language is known.
    ``score`` is the share of the best language when sizes are read as code lengths.
    ``reliable`` is false if the second-best size is within ``margin`` of the best.
    """
    sample = language_samples(docs, in_fold(folds, fold), per_language, languages, dictionary_bytes)
    rows = sample.orderBy("lang", "doc_id", "text").select("lang", "text").collect()
    content = dictionaries([tuple(row) for row in rows], dictionary_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(content)
        encoders = []
        settings = zstandard.ZstdCompressionParameters(**ENCODING)
        for text in content.values():
            known = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            encoders.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        for batch in batches:
            langs, scores, sure = [], [], []
            for text in batch["text"].to_pylist():
                if not names or text is None or not LETTER.search(text):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    sure.append(False)
                    continue
                sizes = np.array(encoded_sizes(text, encoders), float)
                best = int(sizes.argmin())
                langs.append(names[best])
                scores.append(float(1 / np.exp(np.minimum(sizes[best] - sizes, 0) / 4).sum()))
                sure.append(len(sizes) == 1 or bool(np.partition(sizes, 1)[1] > (1 + margin) * sizes[best]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["held_out"], pa.array(langs, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                names=["doc_id", "held_out", "lang_pred", "score", "reliable"])

    return docs.select("doc_id", in_fold(folds, fold).alias("held_out"), "text").mapInArrow(
        run, "doc_id LONG, held_out BOOLEAN, lang_pred STRING, score DOUBLE, reliable BOOLEAN")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a known one."""
    return detect_language(read_table(spark, root, "documents"))
