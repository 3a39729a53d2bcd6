"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word is a lower-cased run of letters. In-vocabulary words are scored by their log frequency in
each language. Out-of-vocabulary (OOV) words get the mean score of their longest known n-grams.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
    when,
)

from stakeline.llm.batches import (
    configure_python_workers,
    release_memory,
    iter_text_chunks,
    make_text_udf,
)
from stakeline.llm.rows import expand_struct, pack_rows, unpack_rows, with_struct_fields
from stakeline.llm.words import TokenizedTexts, letters, expand_group_counts
from stakeline.operators.joins import fits_broadcast, join_lookup, join_salted
from stakeline.operators.skew import spread
from stakeline.session import parallelism, session_settings
from stakeline.workspace import Store, scratch_tables, store

UNDETERMINED = "und"

# Features are keyed by n-gram length; this sentinel marks whole-word features.
_WORD_FEATURE_LENGTH = 0

# A task flushes its counts whenever it reaches this many distinct words.
_WORDS_PER_TASK = 500_000
_WORDS_PER_BATCH = 10_000

# Shuffle files are unused once a step is materialized, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class FeatureTable:
    """Sorted feature ``hashes``, each with a row of per-language log frequencies."""

    hashes: np.ndarray
    scores: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``hashes`` found in the table, and the scores of those matches."""
        rows = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        is_known = self.hashes[rows] == hashes
        return is_known, self.scores.take(rows[is_known], axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its sorted ``languages`` and one feature table per feature length.

    If the model is too large to broadcast, ``tables`` holds only frequent words. The remaining
    features are in ``stored``, with per-language ``scores`` for each ``length`` and ``feature``.
    """

    languages: Sequence[str]
    tables: dict[int, FeatureTable]
    stored: DataFrame | None = None

    def identify(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Predict each text's language, scored by a softmax over the mean word log frequencies.

        ``coverage`` is the fraction of words with at least one letter known to the model.
        """
        if self.stored is not None:
            table = pa.table(
                {"place": np.arange(len(texts)), "text": pa.array(texts, pa.string())}
            )
            predictions = identify_languages(
                self.stored.sparkSession.createDataFrame(table), self
            )
            results = (
                predictions.drop("text").toArrow().sort_by("place").drop(["place"])
            )
            return {name: results[name].to_numpy() for name in results.column_names}
        if _WORD_FEATURE_LENGTH not in self.tables:
            zeros = np.zeros(len(texts))
            undetermined = np.full(len(texts), UNDETERMINED)
            return {"lang_pred": undetermined, "score": zeros, "coverage": zeros}
        words = TokenizedTexts(texts, letters())
        unique_hashes, inverse = np.unique(words.hashes, return_inverse=True)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        scores, is_covered = self._score_words(words, word_indices)
        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        means = _group_means(text_ids, scores.take(inverse, axis=0), len(texts))
        num_uncovered = np.bincount(
            text_ids[~is_covered[inverse]], minlength=len(texts)
        )
        confidence = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
        best_language = np.array(self.languages, object)[means.argmax(axis=1)]
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        return {
            "lang_pred": np.where(has_letter, best_language, UNDETERMINED),
            "score": confidence * has_letter,
            "coverage": (words.counts - num_uncovered)
            / np.maximum(words.counts, 1)
            * has_letter,
        }

    def score_frequent_words(self, texts: list[str]) -> dict[str, Sequence]:
        """Sum each text's scores for words in ``tables``; return unmatched words as ``others``."""
        words = TokenizedTexts(texts, letters())
        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        unique_hashes, inverse = np.unique(words.hashes, return_inverse=True)
        is_known = np.zeros(len(unique_hashes), bool)
        scores = np.zeros((len(unique_hashes), len(self.languages)))
        if _WORD_FEATURE_LENGTH in self.tables:
            is_known, word_scores = self.tables[_WORD_FEATURE_LENGTH].look_up(
                unique_hashes
            )
            scores[is_known] = word_scores
        folded = words.folded.tobytes().decode("utf-32-le")
        unmatched_words = [[] for _ in texts]
        spans = np.column_stack([text_ids, words.starts, words.ends])[
            ~is_known[inverse]
        ]
        for text_id, start, end in spans.tolist():
            unmatched_words[text_id].append(folded[start:end])
        return {
            "has_letter": [any(map(str.isalpha, text)) for text in texts],
            "words": words.counts,
            "covered": np.bincount(text_ids[is_known[inverse]], minlength=len(texts)),
            "scores": _group_sums(
                text_ids, scores.take(inverse, axis=0), len(texts)
            ).tolist(),
            "others": unmatched_words,
        }

    def _score_words(
        self, words: TokenizedTexts, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores of the words at ``indices``, and whether each has a known letter."""
        scores = np.zeros((len(indices), len(self.languages)))
        is_covered, word_scores = self.tables[_WORD_FEATURE_LENGTH].look_up(
            words.hashes[indices]
        )
        scores[is_covered] = word_scores
        oov_rows = np.flatnonzero(~is_covered)
        for length in sorted(self.tables.keys() - {_WORD_FEATURE_LENGTH}, reverse=True):
            # A word's n-grams include its leading and trailing space.
            starts = words.starts[indices[oov_rows]] - 1
            ends = words.ends[indices[oov_rows]] + 1
            word_ids, offsets = expand_group_counts(
                np.maximum(ends - starts - length + 1, 0)
            )
            ngram_starts = starts[word_ids] + offsets
            is_known, ngram_scores = self.tables[length].look_up(
                words.hash_spans(ngram_starts, ngram_starts + length)
            )
            scores[oov_rows] = _group_means(
                word_ids[is_known], ngram_scores, len(oov_rows)
            )
            has_letter = (length > 1) | (words.folded[ngram_starts] != ord(" "))
            is_covered[oov_rows[word_ids[is_known & has_letter]]] = True
            oov_rows = oov_rows[
                np.bincount(word_ids[is_known], minlength=len(oov_rows)) == 0
            ]
        return scores, is_covered


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_ngram_length: int = 4,
    least_frequency: float = 1e-6,
    model_cells: int = 2**23,
) -> LanguageModel:
    """Train a model from word and n-gram counts of documents with a non-null text and language.

    Each language keeps every feature observed for it. Unseen features are smoothed to a tenth of
    ``least_frequency`` or of the lowest observed frequency, whichever is smaller. Input rows are
    not deduplicated.

    The model is collected in full only if it has at most ``model_cells`` scores and fits the
    session's broadcast limit. Otherwise only the most frequent words, down to ``least_frequency``,
    are broadcast; the rest is materialized and looked up through joins, with the same results.
    """
    examples = documents.select(
        col(language_column).cast("string").alias("lang"),
        col(text_column).alias("text"),
    ).dropna()
    spark = documents.sparkSession
    configure_python_workers(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_tables(
        spark
    ) as stored:
        partial_counts = examples.mapInArrow(
            _count_words, "lang string, feature string, count long"
        )
        words = stored(
            _sum_counts(
                partial_counts.withColumn("length", lit(_WORD_FEATURE_LENGTH)),
                "feature",
            )
        )
        ngrams = stored(
            _sum_counts(_extract_ngrams(spread(words), max_ngram_length), "feature")
        )
        features = words.unionByName(ngrams)
        totals = stored(_sum_counts(features).withColumnRenamed("count", "total"))
        languages = sorted(
            name for (name,) in totals.select("lang").distinct().collect()
        )
        frequency = (col("count") / col("total")).alias("frequency")
        frequencies = join_lookup(features, totals, ["lang", "length"])
        frequencies = frequencies.select("lang", "length", "feature", frequency)
        num_rows, min_observed = frequencies.agg(count("*"), F.min("frequency")).first()
        if not num_rows:
            return LanguageModel(languages, {})
        unseen_frequency = min(least_frequency, min_observed) / 10
        max_features = model_cells // len(languages)
        stored_features = None
        if num_rows > max_features or not fits_broadcast(features):
            frequencies, stored_features = _split_model(
                frequencies, max_features, least_frequency, stored
            )
            stored_features = store(
                _scores_by_feature(stored_features, languages, unseen_frequency)
            )
        collected = frequencies.toArrow()
    tables = {
        length: _build_feature_table(
            collected.filter(pc.field("length") == length), languages, unseen_frequency
        )
        for length in collected["length"].unique().to_pylist()
    }
    return LanguageModel(languages, tables, stored_features)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add a document-level ``lang_pred`` column, plus ``score`` and ``coverage`` in [0, 1].

    The score is near 1 for text in a single trained language and lower for mixed-language text.
    It only compares the trained languages, so an unknown script shows up as low coverage instead:
    the fraction of words with a known letter. Ties are broken by language name, ascending.

    Null, empty or letterless texts get 'und' and zeros, as does every text if the model is empty.
    All rows are preserved, including duplicates, and empty input gives empty output. Task memory
    is proportional to the longest text. Existing columns with the same names are overwritten.
    """
    if model.stored is not None:
        return _identify_by_joins(documents, model, text_column)
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, coverage double"
    identify_udf = make_text_udf(spark, schema, lambda: broadcast_model.value.identify)
    return with_struct_fields(documents, identify_udf(text_column))


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_column: str = "text",
    min_coverage: float = 0.5,
) -> DataFrame:
    """Keep documents in a trained language that meet both thresholds, preserving the schema."""
    identified = identify_languages(pack_rows(documents, text=col(text_column)), model)
    meets_thresholds = (col("score") >= min_score) & (col("coverage") >= min_coverage)
    return unpack_rows(
        identified.filter((col("lang_pred") != UNDETERMINED) & meets_thresholds)
    )


def _identify_by_joins(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> DataFrame:
    """Score frequent words map-side, and join only the remaining words to the stored model."""
    spark = documents.sparkSession
    num_languages = len(model.languages)
    broadcast_model = spark.sparkContext.broadcast(replace(model, stored=None))
    score_udf = make_text_udf(
        spark,
        "has_letter boolean, words long, covered long, scores array<double>, others array<string>",
        lambda: broadcast_model.value.score_frequent_words,
    )
    # Duplicate texts share a key, which scales their sums but leaves their means unchanged.
    text = coalesce(col(text_column), lit(""))
    key = unhex(sha2(text, 256))
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_tables(
        spark
    ) as stored:
        texts = documents.select(key.alias("key"), expand_struct(score_udf(text)))
        # Shuffle words with a numeric text ID, since the hash key is several times a word's size.
        texts = stored(texts.withColumn("text_no", monotonically_increasing_id()))
        unmatched_words = texts.select("text_no", explode("others").alias("word"))
        lookup_scores = (
            _score_with_stored_model(unmatched_words, model, stored)
            .groupBy("text_no")
            .agg(
                array([F.sum(score) for score in _scores(num_languages)]).alias(
                    "scores"
                ),
                F.sum("covered").alias("covered"),
            )
            .join(texts.select("text_no", "key").hint("merge"), "text_no")
        )
        partial_scores = texts.drop("others").unionByName(
            lookup_scores, allowMissingColumns=True
        )
        num_words = greatest(F.sum("words"), lit(1))
        means = partial_scores.groupBy("key").agg(
            F.max("has_letter").alias("has_letter"),
            array([F.sum(score) / num_words for score in _scores(num_languages)]).alias(
                "scores"
            ),
            (F.sum("covered") / num_words).alias("coverage"),
        )
        max_score = col("top")
        has_letter = col("has_letter")
        best_language = lit(list(model.languages))[
            array_position("scores", max_score) - 1
        ]
        confidence = 1 / aggregate(
            "scores", lit(0.0), lambda acc, x: acc + exp(x - max_score)
        )
        results = store(
            means.withColumn("top", array_max("scores")).select(
                "key",
                when(has_letter, best_language)
                .otherwise(UNDETERMINED)
                .alias("lang_pred"),
                when(has_letter, confidence).otherwise(0.0).alias("score"),
                when(has_letter, col("coverage")).otherwise(0.0).alias("coverage"),
            )
        )
    identified = join_lookup(pack_rows(documents, key=key), results, ["key"], "left")
    return unpack_rows(identified, "lang_pred", "score", "coverage")


def _score_with_stored_model(
    words: DataFrame, model: LanguageModel, stored: Store
) -> DataFrame:
    """Look up ``scores`` and a 0/1 ``covered`` flag for each (``text_no``, ``word``) row."""
    is_word = col("length") == _WORD_FEATURE_LENGTH
    is_known = col("scores").isNotNull()
    vocabulary = model.stored.filter(is_word).select(
        col("feature").alias("word"), "scores"
    )
    joined = join_salted(
        words, vocabulary.hint("merge"), ["word"], "left", deal_by="text_no"
    )
    joined = stored(joined.withColumn("word", when(~is_known, col("word"))))
    known_scores = joined.filter(is_known).select(
        "text_no", "scores", lit(1).alias("covered")
    )
    known_ngrams = model.stored.filter(~is_word)
    max_ngram_length = known_ngrams.agg(F.max("length")).first()[0]
    if max_ngram_length is None:
        return known_scores
    oov_words = joined.select("text_no", "word").dropna()
    # Use word IDs, since repeating a word for each of its n-grams is quadratic in its length.
    words_with_ids = stored(
        oov_words.select("word")
        .distinct()
        .withColumn("word_no", monotonically_increasing_id())
    )
    repartitioned = words_with_ids.repartition(
        parallelism(words.sparkSession), "word_no"
    )
    ngrams = _extract_ngrams(
        repartitioned.withColumnRenamed("word", "feature"), max_ngram_length
    )
    matched_ngrams = join_lookup(ngrams, known_ngrams, ["length", "feature"])
    by_length = matched_ngrams.groupBy("word_no", "length").agg(
        array([avg(score) for score in _scores(len(model.languages))]).alias("scores"),
        F.max(col("feature") != " ").cast("int").alias("covered"),
    )
    longest_ngram_aggs = [
        max_by(name, "length").alias(name) for name in ("scores", "covered")
    ]
    backoff_scores = by_length.groupBy("word_no").agg(*longest_ngram_aggs)
    word_scores = stored(
        backoff_scores.join(repartitioned.hint("merge"), "word_no").drop("word_no")
    )
    oov_scores = join_salted(
        oov_words, word_scores.hint("merge"), ["word"], deal_by="text_no"
    )
    return known_scores.unionByName(oov_scores.drop("word"))


def _scores(num_languages: int) -> list[Column]:
    return [col("scores")[index] for index in range(num_languages)]


def _split_model(
    features: DataFrame, max_words: int, least_frequency: float, stored: Store
) -> tuple[DataFrame, DataFrame]:
    """Split features into up to ``max_words`` frequent words (in all languages) and the rest."""
    join_keys = ["length", "feature"]
    frequent_words = stored(
        features.filter(
            (col("length") == _WORD_FEATURE_LENGTH)
            & (col("frequency") >= least_frequency)
        )
        .orderBy(desc("frequency"), "feature")
        .limit(max_words)
        .select(join_keys)
    )
    return (
        join_lookup(features, frequent_words, join_keys, "left_semi"),
        join_lookup(features, frequent_words, join_keys, "left_anti"),
    )


def _scores_by_feature(
    features: DataFrame, languages: Sequence[str], unseen_frequency: float
) -> DataFrame:
    frequencies = map_from_entries(collect_list(struct("lang", "frequency")))
    scores = [
        log(coalesce(col("frequencies")[name], lit(unseen_frequency)))
        for name in languages
    ]
    return (
        features.groupBy("length", "feature")
        .agg(frequencies.alias("frequencies"))
        .select("length", "feature", array(scores).cast("array<float>").alias("scores"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(Counter)

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            language, word_counts = counts.popitem()
            for chunk in batched(word_counts, _WORDS_PER_BATCH):
                columns = [
                    [language] * len(chunk),
                    list(chunk),
                    [word_counts[word] for word in chunk],
                ]
                yield pa.record_batch(columns, ["lang", "feature", "count"])

    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            folded = TokenizedTexts(texts, letters()).folded_texts()
            for language, text in zip(
                batch["lang"][rows].to_pylist(), folded, strict=True
            ):
                counts[language].update(text.split())
            if sum(map(len, counts.values())) >= _WORDS_PER_TASK:
                yield from flush_counts()
    yield from flush_counts()
    release_memory()


def _extract_ngrams(words: DataFrame, max_ngram_length: int) -> DataFrame:
    padded = concat(lit(" "), "feature", lit(" "))
    # Unlike repeated substring calls, a lookahead regex is linear in the word length.
    patterns = [f"(?=(.{{{length}}}))." for length in range(1, max_ngram_length + 1)]
    by_length = [regexp_extract_all(padded, lit(pattern)) for pattern in patterns]
    ngrams = words.withColumn("feature", explode(concat(*by_length)))
    return ngrams.withColumn("length", F.length("feature"))


def _sum_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    return counts.groupBy("lang", "length", *extra_keys).agg(
        F.sum("count").alias("count")
    )


def _build_feature_table(
    features: pa.Table, languages: Sequence[str], unseen_frequency: float
) -> FeatureTable:
    hashes = []
    for _, texts in iter_text_chunks(features["feature"].combine_chunks()):
        tokens = TokenizedTexts(texts, letters())
        hashes.append(
            tokens.hash_spans(tokens.text_starts[:-1], tokens.text_starts[1:] - 1)
        )
    unique_hashes, rows = np.unique(np.concatenate(hashes), return_inverse=True)
    scores = np.full(
        (len(unique_hashes), len(languages)), math.log(unseen_frequency), np.float32
    )
    columns = pc.index_in(features["lang"], pa.array(languages)).to_numpy()
    scores[rows, columns] = np.log(features["frequency"].to_numpy())
    return FeatureTable(unique_hashes, scores)


def _group_sums(groups: np.ndarray, scores: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, num_groups) for column in scores.T]
    )


def _group_means(groups: np.ndarray, scores: np.ndarray, num_groups: int) -> np.ndarray:
    sums = _group_sums(groups, scores, num_groups)
    return sums / np.maximum(np.bincount(groups, minlength=num_groups), 1)[:, None]
