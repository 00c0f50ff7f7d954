"""Score texts with a class-based bigram language model.

A text is tokenized into its ASCII-lowercased words plus one end token. The probability of a token
is P(class | previous class) * P(token | class). Every training word is assigned a class: the most
frequent words are clustered with the exchange algorithm, and each remaining word is then assigned
to the class that best fits its contexts. ``RARE`` is therefore reserved for out-of-vocabulary
words, which are treated as a single word with a count of one.

Frequent words are hot keys, so they are broadcast as a size-limited lexicon. Counts and classes
for all other words are looked up with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)
from kerbside.llm.corpus import (
    count_words,
    top_frequent_words,
    select_texts_with_unique_ids,
    map_texts,
)
from kerbside.llm.word_classes import (
    BOUNDARY,
    CONTEXT_DTYPE,
    FIRST_FREE,
    RARE,
    Clustering,
    classify_rare_words,
    cluster_words,
)
from kerbside.operators.joins import salted_join
from kerbside.workspace import (
    create_local_dataframe,
    materialize_as_parquet,
    write_table,
)

# A text's out-of-lexicon words, in order, with the classes of the previous and next tokens.
# A neighbour's class is null if that neighbour is also out of lexicon.
_OUT_OF_LEXICON_FIELD = "unlisted array<struct<word: string, before: int, after: int>>"


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model. ``n_tokens`` and ``n_types`` include the end token.

    ``vocabulary`` holds every ``word`` with its ``count`` and ``class``. ``lexicon`` holds the
    frequent words, sorted by descending count. ``clustering`` holds the classes of the lexicon
    words and the class transition counts over all words.
    """

    vocabulary: DataFrame
    lexicon: pa.Table
    clustering: Clustering
    n_tokens: int
    n_types: int

    def log_transitions(self) -> np.ndarray:
        """Return log10 P(class | previous class), Witten-Bell smoothed towards the class priors."""
        counts = self.clustering.transitions
        class_counts = counts.sum(axis=0)
        class_counts[[BOUNDARY, RARE]] += 1
        n_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
        smoothed = counts + n_successors * class_counts / class_counts.sum()
        # Distribute the single out-of-vocabulary pseudocount across the possible previous classes.
        smoothed[:, RARE] += class_counts / class_counts.sum()
        with np.errstate(divide="ignore"):
            return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))

    def log_emissions(self) -> np.ndarray:
        """Return log10 P(token | class) for the end token, unseen words and each lexicon word."""
        class_counts = self.clustering.transitions.sum(axis=0)
        word_counts = self.lexicon["count"].to_numpy()
        lexicon_probs = word_counts / class_counts[self.clustering.classes[FIRST_FREE:]]
        return np.log10(np.concatenate([[1, 1], lexicon_probs]))


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    clustered_words: int = 20_000,
    sweeps: int = 5,
    lexicon_words: int = 500_000,
) -> ClassModel:
    """Fit a model on ``docs``, assigning every word to one of ``n_classes`` classes.

    The exchange algorithm runs for up to ``sweeps`` passes over the ``clustered_words`` most
    frequent words, whose classes are held in task memory. The remaining words are then assigned in
    a single pass and the transitions are recounted. ``lexicon_words`` limits the broadcast size.

    A null or empty text contributes one end token, and empty input produces an empty model. Null
    and duplicate ids are handled by ``deduplicate_by_id``, and extra columns are ignored. Ties in
    word frequency are broken alphabetically.
    """
    texts = select_texts_with_unique_ids(docs)
    word_counts = count_words(
        texts, lambda text_array: split_words(pc.ascii_lower(text_array))[0]
    )
    frequent_vocab = _collect_by_count_desc(
        top_frequent_words(materialize_as_parquet(word_counts, "counts"), lexicon_words)
    )
    frequent_vocab = frequent_vocab.slice(0, min(clustered_words, len(frequent_vocab)))

    frequent_words = pa.array(frequent_vocab["word"].to_pylist(), pa.string())
    clustering = cluster_words(
        _count_bigrams(texts, frequent_words), len(frequent_words), n_classes, sweeps
    )
    frequent_vocab = frequent_vocab.append_column(
        "class", pa.array(clustering.classes[FIRST_FREE:], pa.int32())
    )
    rare_vocab = classify_rare_words(
        _count_contexts(texts, frequent_words, clustering), clustering
    )
    combined_vocab = rare_vocab.unionByName(
        texts.sparkSession.createDataFrame(frequent_vocab)
    )
    vocabulary = materialize_as_parquet(combined_vocab, "vocabulary")

    lexicon = _collect_by_count_desc(top_frequent_words(vocabulary, lexicon_words))
    classes = np.concatenate([[BOUNDARY, RARE], lexicon["class"].to_numpy()])
    transitions = _count_class_transitions(
        texts, vocabulary, lexicon, classes, FIRST_FREE + n_classes
    )
    n_tokens = int(transitions.sum())
    n_types = vocabulary.count() + (n_tokens > 0)
    return ClassModel(
        vocabulary, lexicon, Clustering(classes, transitions), n_tokens, n_types
    )


def score_documents(model: ClassModel, docs: DataFrame) -> DataFrame:
    """Compute each document's ``score`` (log10 probability) and per-token ``perplexity``.

    The result also includes ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``base_score`` (the score under a unigram model with add-one smoothing). A null or empty text is
    scored as a single end token. Null and duplicate ids are handled by ``deduplicate_by_id``, empty
    input returns no rows, and extra columns are ignored.
    """
    lexicon_scores = materialize_as_parquet(
        _score_by_lexicon(model, select_texts_with_unique_ids(docs)), "scores"
    )
    out_of_lexicon_scores = _score_out_of_lexicon(model, lexicon_scores)
    score = F.col("score") + F.coalesce("unlisted_score", F.lit(0.0))
    return lexicon_scores.join(out_of_lexicon_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("credit", F.lit(0.0))).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def save_class_model(model: ClassModel, path: str) -> None:
    """Save a model as Parquet in the new directory ``path``, for scoring in other applications."""
    spark = model.vocabulary.sparkSession
    clustering = model.clustering
    write_table(model.vocabulary, f"{path}/vocabulary")
    write_table(spark.createDataFrame(model.lexicon), f"{path}/lexicon")
    clustering_arrays = clustering.classes.tolist(), clustering.transitions.tolist()
    schema = "classes array<long>, transitions array<array<double>>, n_tokens long, n_types long"
    summary = create_local_dataframe(
        spark, [(*clustering_arrays, model.n_tokens, model.n_types)], schema
    )
    write_table(summary, f"{path}/classes")


def load_class_model(spark: SparkSession, path: str) -> ClassModel:
    """Load a model saved by ``save_class_model``, without collecting its vocabulary."""
    classes, transitions, n_tokens, n_types = spark.read.parquet(
        f"{path}/classes"
    ).first()
    clustering = Clustering(np.array(classes), np.array(transitions))
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    lexicon = _collect_by_count_desc(spark.read.parquet(f"{path}/lexicon"))
    return ClassModel(vocabulary, lexicon, clustering, n_tokens, n_types)


def _collect_by_count_desc(word_counts: DataFrame) -> pa.Table:
    sort_keys = [("count", "descending"), ("word", "ascending")]
    return word_counts.toArrow().sort_by(sort_keys).combine_chunks()


def _count_bigrams(texts: DataFrame, frequent_words: pa.Array) -> DataFrame:
    vocab_size = FIRST_FREE + len(frequent_words)

    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = _index_tokens(
            *split_words(pc.ascii_lower(batch["text"])), frequent_words
        )
        pairs, counts = np.unique(
            np.roll(tokens, 1) * vocab_size + tokens, return_counts=True
        )
        return {"pair": pairs, "count": counts}

    grouped_pairs = map_texts(
        texts.select("text"), count_batch, "pair long, count long"
    ).groupBy("pair")
    return grouped_pairs.agg(F.sum("count").alias("count")).select(
        F.expr(f"pair div {vocab_size}").cast("int").alias("first"),
        (F.col("pair") % vocab_size).cast("int").alias("second"),
        "count",
    )


def _count_contexts(
    texts: DataFrame, frequent_words: pa.Array, clustering: Clustering
) -> DataFrame:
    """Return packed ``contexts`` counts per batch for each ``word`` not in ``frequent_words``."""
    n_classes = len(clustering.transitions)
    n_contexts = 2 * n_classes + 1

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        tokens = _index_tokens(words, offsets, frequent_words)
        classes = clustering.classes[tokens]
        positions = np.flatnonzero(tokens == RARE)
        rare_words = words.filter(
            tokens[tokens != BOUNDARY] == RARE
        ).dictionary_encode()
        rare_codes = rare_words.indices.to_numpy().astype(np.int64)
        token_codes = np.full(tokens.size, -1)
        token_codes[positions] = rare_codes
        left_keys = (rare_codes * n_contexts + classes[positions - 1])[
            token_codes[positions - 1] != rare_codes
        ]
        right_keys = (
            rare_codes * n_contexts
            + n_classes
            + np.where(
                token_codes[positions + 1] == rare_codes,
                n_classes,
                classes[positions + 1],
            )
        )
        keys, counts = np.unique(
            np.concatenate([left_keys, right_keys]), return_counts=True
        )
        packed = np.rec.fromarrays([keys % n_contexts, counts], CONTEXT_DTYPE)
        context_offsets = np.searchsorted(
            keys, np.arange(len(rare_words.dictionary) + 1) * n_contexts
        )
        return {
            "word": rare_words.dictionary,
            "contexts": to_binary_array(packed, context_offsets),
        }

    return map_texts(texts.select("text"), count_batch, "word string, contexts binary")


def _count_class_transitions(
    texts: DataFrame,
    vocabulary: DataFrame,
    lexicon: pa.Table,
    classes: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Build the class transition count matrix, using every word's assigned class."""
    lexicon_broadcast = texts.sparkSession.sparkContext.broadcast(
        (lexicon["word"].combine_chunks(), classes)
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        lexicon_words, lexicon_classes = lexicon_broadcast.value
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        token_classes = lexicon_classes[_index_tokens(words, offsets, lexicon_words)]
        prev_classes = np.roll(token_classes, 1)
        batch_counts = np.bincount(
            (prev_classes * n_classes + token_classes)[
                (prev_classes != RARE) & (token_classes != RARE)
            ]
        )
        return {
            "doc_id": batch["doc_id"],
            # The first row holds the counts for the whole batch.
            "steps": to_list_array(
                batch_counts, np.minimum(np.arange(offsets.size), 1) * batch_counts.size
            ),
            "unlisted": _extract_out_of_lexicon(words, offsets, token_classes),
        }

    batch_results = map_texts(
        texts, count_batch, f"doc_id long, steps array<long>, {_OUT_OF_LEXICON_FIELD}"
    )
    partial_counts = materialize_as_parquet(batch_results, "steps")
    in_out_transitions = F.stack(
        F.lit(2), "place", "before", "class", F.col("place") + 1, "class", "after"
    )
    transitions = _join_vocabulary(partial_counts, vocabulary).select(
        "doc_id", in_out_transitions.alias("place", "first", "second")
    )
    # A transition between two out-of-lexicon words yields two partial rows, merged by document and
    # position. Complete transitions are pre-aggregated by matrix cell before the shuffle.
    cell_index = F.col("first") * n_classes + F.col("second")
    out_of_lexicon_counts = transitions.groupBy(
        F.when(cell_index.isNull(), F.col("doc_id")), F.coalesce(cell_index, "place")
    ).agg(
        (F.max("first") * n_classes + F.max("second")).alias("cell"),
        F.count("first").alias("count"),
    )
    lexicon_counts = partial_counts.select(F.posexplode("steps").alias("cell", "count"))
    total_counts = (
        lexicon_counts.union(out_of_lexicon_counts.select("cell", "count"))
        .groupBy("cell")
        .sum("count")
    )
    cell_indices, counts = (
        column.to_numpy() for column in total_counts.toArrow().columns
    )
    return np.bincount(cell_indices, counts, n_classes * n_classes).reshape(
        n_classes, n_classes
    )


def _score_by_lexicon(model: ClassModel, texts: DataFrame) -> DataFrame:
    """Compute partial scores that exclude out-of-lexicon words and their transitions.

    ``base_score`` treats those words as out of vocabulary.
    """
    n_end_tokens = model.clustering.transitions[:, BOUNDARY].sum()
    counts = np.concatenate([[n_end_tokens, 0], model.lexicon["count"].to_numpy()])
    tables_broadcast = texts.sparkSession.sparkContext.broadcast(
        {
            "words": model.lexicon["word"].combine_chunks(),
            "classes": model.clustering.classes,
            "is_known": counts > 0,
            "unigrams": np.log10((counts + 1) / (model.n_tokens + model.n_types + 1)),
            "emissions": model.log_emissions(),
            "transitions": model.log_transitions(),
        }
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        tables = tables_broadcast.value
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        tokens = _index_tokens(words, offsets, tables["words"])
        row_indices = offsets_to_row_indices(offsets + np.arange(offsets.size))
        token_classes = tables["classes"][tokens]
        transition_scores = tables["transitions"][
            np.roll(token_classes, 1), token_classes
        ]
        transition_scores[(tokens == RARE) | (np.roll(tokens, 1) == RARE)] = 0
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets) + 1,
            "n_known": np.bincount(row_indices, tables["is_known"][tokens]).astype(
                np.int64
            ),
            "base_score": np.bincount(row_indices, tables["unigrams"][tokens]),
            "score": np.bincount(
                row_indices, transition_scores + tables["emissions"][tokens]
            ),
            "unlisted": _extract_out_of_lexicon(words, offsets, token_classes),
        }

    return map_texts(
        texts,
        score_batch,
        f"doc_id long, n_tokens long, n_known long, base_score double, score double, {_OUT_OF_LEXICON_FIELD}",
    )


def _score_out_of_lexicon(model: ClassModel, lexicon_scores: DataFrame) -> DataFrame:
    """Compute out-of-lexicon contributions to each document's known-token count and both scores."""
    log_transitions = model.log_transitions()
    class_counts = np.maximum(model.clustering.transitions.sum(axis=0), 1)

    def broadcast_matrix(matrix: np.ndarray, *column_names: str) -> DataFrame:
        columns = [*np.indices(matrix.shape, np.int32).reshape(2, -1), matrix.ravel()]
        return F.broadcast(
            lexicon_scores.sparkSession.createDataFrame(
                pa.table(columns, list(column_names))
            )
        )

    prev_class = F.lag("class").over(Window.partitionBy("doc_id").orderBy("place"))
    word_score = F.col("entering") + F.log10(F.coalesce("count", F.lit(1)))
    return (
        _join_vocabulary(lexicon_scores, model.vocabulary)
        .withColumn("before", F.coalesce("before", prev_class))
        .join(
            broadcast_matrix(
                log_transitions - np.log10(class_counts), "before", "class", "entering"
            ),
            ["before", "class"],
        )
        .join(
            broadcast_matrix(log_transitions, "class", "after", "leaving"),
            ["class", "after"],
            "left",
        )
        .groupBy("doc_id")
        .agg(
            F.count("count").alias("n_found"),
            F.sum(F.log10(F.col("count") + 1)).alias("credit"),
            F.sum(word_score + F.coalesce("leaving", F.lit(0.0))).alias(
                "unlisted_score"
            ),
        )
    )


def _extract_out_of_lexicon(
    words: pa.Array, offsets: np.ndarray, classes: np.ndarray
) -> pa.Array:
    """Build the ``unlisted`` column, given the token ``classes`` looked up in the lexicon."""
    positions = np.flatnonzero(classes == RARE)
    is_out_of_lexicon = classes[classes != BOUNDARY] == RARE
    context_classes = (classes[positions + shift].astype(np.int32) for shift in (-1, 1))
    fields = [
        words.filter(is_out_of_lexicon),
        *(pa.array(context, mask=context == RARE) for context in context_classes),
    ]
    entries = pa.StructArray.from_arrays(fields, ["word", "before", "after"])
    return to_list_array(entries, lengths_to_offsets(is_out_of_lexicon)[offsets])


def _join_vocabulary(partial_results: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode the out-of-lexicon words and look up their ``class`` and ``count``.

    ``place`` is the word's index in ``unlisted``. ``count`` is null for out-of-vocabulary words.
    """
    entries = partial_results.select(
        "doc_id", F.posexplode("unlisted").alias("place", "entry")
    )
    joined = salted_join(
        entries.select("doc_id", "place", "entry.*"), vocabulary, ["word"], "left"
    )
    return joined.drop("word").fillna(RARE, ["class"])


def _index_tokens(
    words: pa.Array, offsets: np.ndarray, lexicon_words: pa.Array
) -> np.ndarray:
    """Return a flat array of token ids. Each end token is also the next text's start context."""
    word_ids = (
        pc.index_in(words, lexicon_words).fill_null(RARE - FIRST_FREE).to_numpy()
        + FIRST_FREE
    )
    return np.insert(word_ids.astype(np.int64), offsets[1:], BOUNDARY)
