"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is compressed
with every dictionary and assigned the language with the smallest output. When the second-best output
is nearly as small, as for mixed or unknown languages, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import literal, aliased_columns, quoted
from leadlens.llm.batches import limit_batch_bytes, select_texts, utf8_texts
from leadlens.runtime import spread
from leadlens.sources.tables import create_summary_df

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Words consist of ASCII letters and any non-ASCII characters; the length cap splits scripts without spaces.
_DICTIONARY_WORD = r"[a-z\P{ASCII}]{1,24}"
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Compress in chunks; otherwise a long text would mostly match its own content instead of the dictionary.
_CHUNK_BYTES = 2048

# Pad each chunk: Zstandard stores it raw unless it shrinks, which would hide dictionary savings on short texts.
_COMPRESSIBLE_TAIL = bytes(48)

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one compression dictionary per language, in descending order of training text count."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        language_column: str = "lang",
        id_column: str = "doc_id",
        text_column: str = "text",
        texts_per_language: int = 1000,
        words_per_language: int = 8192,
        max_languages: int = 512,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Build dictionaries from a seeded sample of at most `texts_per_language` full texts per language.

        The id is used only for sampling. Rows with a null text or language are ignored, as are
        languages with no words. Raises ValueError if there are more than `max_languages` languages.
        """
        limit_batch_bytes(docs.sparkSession)
        labelled = docs.selectExpr(
            f"string({quoted(language_column)}) AS lang",
            f"string({quoted(text_column)}) AS text",
            f"{quoted(id_column)} AS id",
        ).filter("lang IS NOT NULL AND text <> ''")
        doc_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .take(max_languages + 1)
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"{language_column} names more than {max_languages} languages."
            )
        # Pre-sample twice the target size to avoid shuffling the remaining texts.
        sample_rates = [
            {"lang": lang, "rate": 2 * texts_per_language / count}
            for lang, count in doc_counts
        ]
        sampled = (
            labelled.join(
                F.broadcast(
                    create_summary_df(
                        docs.sparkSession, sample_rates, "lang string, rate double"
                    )
                ),
                "lang",
            )
            .selectExpr(
                "*",
                f"shiftrightunsigned(xxhash64({seed}, id, text), 11) / pow(2, 53) AS draw",
            )
            .filter("draw < rate")
        )
        words = f"explode(array_distinct(regexp_extract_all(lower(text), {literal(_DICTIONARY_WORD)}, 0))) AS word"
        word_counts = (
            _top_n_per_language(sampled, "draw", texts_per_language)
            .selectExpr("lang", words)
            .groupBy("lang", "word")
            .count()
        )
        # Put the most frequent words last, where a match costs the fewest bits.
        content = (
            "array_join(sort_array(collect_list(struct(place, word)), false).word, ' ')"
        )
        top_words = _top_n_per_language(
            word_counts, "count DESC, word", words_per_language
        )
        vocabularies = dict(
            top_words.groupBy("lang").agg(*aliased_columns(content=content)).collect()
        )
        return cls(
            {
                lang: f" {vocabularies[lang]} ".encode().rjust(8)
                for lang, _ in doc_counts
                if lang in vocabularies
            }
        )

    def verdict(self, text: Column | str, min_margin: float = MIN_MARGIN) -> Column:
        """Return a struct of `lang_pred`, `score` and `rejected`, using the full text regardless of length.

        The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the second best.
        A text scoring below `min_margin` is rejected but still reports its best language; ties go to the
        more frequent language. With only one known language, the score is 1. A text that is null or has
        no letters is `und`, scores 0 and is rejected, as is every text if no language is known.
        """
        languages = list(self.dictionaries)
        dictionaries = list(self.dictionaries.values())

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [_build_compressor(content) for content in dictionaries]
            for texts in batches:
                best_matches = (
                    _predict_language(text.decode(errors="replace"), compressors)
                    for text in utf8_texts(texts)
                )
                predictions = [
                    (
                        (UNDETERMINED, 0.0, True)
                        if best_idx is None
                        else (languages[best_idx], margin, margin < min_margin)
                    )
                    for best_idx, margin in best_matches
                ]
                yield pa.array(predictions, _PREDICTION_TYPE)

        return F.arrow_udf(
            predict_batches, "lang_pred string, score double, rejected boolean"
        )(text)

    def identify(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        min_margin: float = MIN_MARGIN,
    ) -> DataFrame:
        """Return the id and `verdict` fields for every row, including duplicates and rows with a null id."""
        texts = spread(select_texts(docs, id_column, text_column))
        predictions = texts.withColumn("verdict", self.verdict("text", min_margin))
        return predictions.select(F.col("id").alias(id_column), "verdict.*")


def _top_n_per_language(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the top `n` rows per language by `order_by`, with their rank as `place`."""
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY lang ORDER BY {order_by}) AS place"
    )
    return ranked.filter(f"place <= {n}")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=18,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: str, compressors: Sequence[zstandard.ZstdCompressor]
) -> tuple[int | None, float]:
    """Return the index of the compressor with the smallest output, and its margin over the second best."""
    if not compressors or not any(map(str.isalpha, text)):
        return None, 0.0
    normalized = b" %b " % b" ".join(
        text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    )
    chunks = [
        normalized[start : start + _CHUNK_BYTES] + _COMPRESSIBLE_TAIL
        for start in range(0, len(normalized), _CHUNK_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]
    best_size, *other_sizes = sorted(sizes)
    return sizes.index(best_size), (
        1 - best_size / other_sizes[0] if other_sizes else 1.0
    )
