"""Language identification by compression.

A text compresses best after text of its own language. Each language gets a raw-content
zstandard dictionary of sample texts; the language whose dictionary leaves the fewest bytes is
the answer, and the lead over the next best says how sure it is. Case is ignored.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Texts are compressed in pieces of so many bytes, so that all of a long text is judged by the
#: dictionaries and not by its own beginning.
PIECE = 4096
#: Compression level of zstandard.
LEVEL = 6


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = 150,
                    dictionary_bytes: int = 1 << 17) -> dict[str, bytes]:
    """Dictionary of each language, from at most ``texts`` of its distinct labelled texts.

    The sample is those with the smallest hashes, so it depends on nothing but texts and labels;
    each text gives an equal share of ``dictionary_bytes``. Rows without text or label don't
    count. The driver holds the dictionaries alone.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(text_col).alias("h")).where(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy("h")
    chosen = rows.select("lang", "h").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
    sample = rows.join(F.broadcast(chosen.select("lang", "h")), ["lang", "h"]).groupBy("lang", "h").agg(
        F.min("text").alias("text"))

    def join(own: pd.DataFrame) -> pd.DataFrame:
        parts = [text.lower().encode() for text in own.sort_values("h")["text"]]
        return pd.DataFrame({"lang": own["lang"][:1], "content": [_joined(parts, dictionary_bytes)]})

    return dict(map(tuple, sample.groupBy("lang").applyInPandas(join, "lang string, content binary").collect()))


def _joined(texts: list[bytes], room: int) -> bytes:
    """The texts' beginnings up to ``room`` bytes; what short texts leave goes to longer ones."""
    parts: list[bytes] = []
    for i, text in enumerate(sorted(texts, key=len)):
        parts.append(text[:room // (len(texts) - i)])
        room -= len(parts[-1])
    return b"\n".join(parts)


@lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    found = []
    for _, content in dictionaries:
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(dict_data=own, write_content_size=False))
    return found


def identify_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct (lang, score) of a text, by the dictionaries of :func:`learn_languages`.

    ``score``, from 0 to 1, is the lead of the best language over the next, as a share of the
    bytes that the next leaves; with one language known it is 1. A text that is null or has no
    letter, or any text if no language is known, is ``und`` with score 0. Of languages that
    leave equally many bytes the first by name wins, with score 0.
    """
    known = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        compressors, rows = _compressors(known), []
        for text in texts:
            if text is None or not known or not LETTER.search(text):
                rows.append((UNKNOWN, 0.0))
                continue
            data = text.lower().encode()
            pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
            left = [sum(len(c.compress(p)) for p in pieces) for c in compressors]
            best = min(range(len(left)), key=left.__getitem__)
            others = left[:best] + left[best + 1:]
            rows.append((known[best][0], (min(others) - left[best]) / min(others) if others else 1.0))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return identify(text)
