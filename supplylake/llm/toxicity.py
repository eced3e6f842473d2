"""Sentence-level toxicity scoring with a string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over all pairs of their distinct words, so a toxic
word is still detected when a character is inserted or deleted. Preprocessing strips punctuation within words and joins
letters that are s p a c e d out. The SVM uses a Nystrom approximation on landmark words, which reduces a sentence's
margin to a sum of word weights that are cached per task. A document's score is that of its most toxic sentence.

Labelled texts may be sentences or whole documents. A clean label applies to every sentence in the text, while a toxic
label applies to at least one. Training therefore uses multiple-instance learning: it alternates between selecting each
text's most toxic sentence and fitting the SVM on those sentences (Andrews, Tsochantaridis and Hofmann, 2002).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.functions.columns import aliased_exprs
from supplylake.llm import arrays
from supplylake.llm.string_kernel import (
    ObfuscationMatcher,
    LandmarkIndex,
    SubsequenceKernel,
    fit_platt_slope,
    fit_svm,
)
from supplylake.scratch import materialize

SENTENCE_WORDS = 24
TEXT_BATCH_BYTES = 8 << 20
CACHE_BYTES = 12 << 20
MAX_KEYWORD_CANDIDATES = 5000
TOP_SENTENCE_TYPE = pa.struct(
    {"margin": pa.float64(), "sentence": pa.string(), "word": pa.string()}
)
# Matches up to three spaces or punctuation marks between two standalone letters.
LETTER_SEPARATOR_PATTERN = r"[\p{Punct} ](?<=(?<![\p{L}\p{N}])\p{L}.)[\p{Punct} ]{0,2}(?=\p{L}(?![\p{L}\p{N}]))"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Attributes:
        sample_rows: maximum number of labelled texts per class, sampled by a hash of their id.
        cues: maximum number of toxic keywords to use as landmarks.
        lookalikes: maximum number of hard negatives (clean words most similar to the keywords) to use as landmarks.
        rounds: number of iterations of sentence selection and SVM fitting.
        cost: SVM penalty (C) for a sentence that violates the margin.
        disguise_weight: sample weight of the augmented toxic sentences, which have a letter inserted into each word.
        jitter: character tolerance for obfuscation matching in the fitted model.
    """

    sample_rows: int = 3000
    cues: int = 192
    lookalikes: int = 96
    rounds: int = 2
    cost: float = 10.0
    disguise_weight: float = 0.1
    jitter: int = 1
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM: a sentence's margin is ``bias`` plus the coefficient-weighted sum of its kernel with each landmark.

    A logistic function with the given ``slope`` converts a text's maximum margin to a probability. A word that differs
    from a landmark by up to ``jitter`` characters gets at least that landmark's weight.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = 0.0
    slope: float = 1.0
    jitter: int = 0

    def worst_sentence(self, text_col: str = "text") -> Column:
        """Return a struct of each text's maximum ``margin``, that ``sentence`` and its highest-weighted ``word``."""

        @F.arrow_udf("margin DOUBLE, sentence STRING, word STRING")
        def worst_sentence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_weights = WordWeights(self)
            for texts in batches:
                chunks = arrays.iter_slices_by_size(
                    arrays.get_byte_lengths(texts), TEXT_BATCH_BYTES
                )
                results = [
                    self._examine(_Sentences(texts[chunk]), word_weights)
                    for chunk in chunks
                ]
                yield pa.chunked_array(results, TOP_SENTENCE_TYPE).combine_chunks()

        return worst_sentence(
            F.regexp_replace(
                F.make_valid_utf8(F.col(text_col).cast("string")),
                LETTER_SEPARATOR_PATTERN,
                "",
            )
        )

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each text is toxic."""
        return 1 / (1 + F.exp(-self.slope * self.worst_sentence(text_col)["margin"]))

    def _examine(
        self, sentences: "_Sentences", word_weights: "WordWeights"
    ) -> pa.StructArray:
        weights = word_weights.of(sentences.vocabulary)
        sentence_ids, word_ids = sentences.distinct_words()
        scores = np.bincount(sentence_ids, weights[word_ids]).astype(np.float64)
        top_ids = _argmax_per_group(scores, sentences.text)

        sizes = np.diff(sentences.bounds)[top_ids]
        positions = arrays.concat_ranges(sentences.bounds[top_ids], sizes)
        tokens = sentences.vocabulary.take(sentences.words[positions])
        top_sentences = pc.binary_join(
            pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(sizes).astype(np.int32), tokens
            ),
            " ",
        )
        top_words = tokens.take(
            _argmax_per_group(
                weights[sentences.words[positions]], arrays.get_parent_indices(sizes)
            )
        )

        has_words = np.bincount(sentences.text, minlength=sentences.texts) > 0
        rows = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
        margins = pc.add(pa.array(scores[top_ids]).take(rows).fill_null(0), self.bias)
        return pa.StructArray.from_arrays(
            [margins, top_sentences.take(rows), top_words.take(rows)],
            fields=TOP_SENTENCE_TYPE,
        )


class WordWeights:
    """Computes each word's contribution to a sentence's margin, either as written or as the landmark it obfuscates.

    Words repeat often within a task, so the first ``memory`` bytes of words are cached, which covers the frequent
    ones. Once the cache is full, uncached words are recomputed on every call.
    """

    def __init__(self, model: ToxicityModel, memory: int = CACHE_BYTES):
        self._landmarks = LandmarkIndex(list(model.landmarks), model.kernel)
        self._coefficients = np.array(model.coefficients)
        landmark_weights = self._as_spelled(pa.array(model.landmarks, pa.string()))
        self._disguises = ObfuscationMatcher(
            dict(zip(model.landmarks, landmark_weights)), model.jitter
        )
        self._memory = memory
        self._words = pa.array([], pa.string())
        self._weights = np.zeros(0)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the weight of each of the distinct ``words``."""
        words = words.cast(pa.string())
        cache_indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy()
        )
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        obfuscation_weights = list(
            map(self._disguises.weight, new_words.to_numpy(zero_copy_only=False))
        )

        weights = np.empty(len(words))
        weights[is_new] = np.maximum(self._as_spelled(new_words), obfuscation_weights)
        weights[~is_new] = self._weights[cache_indices[~is_new]]
        if self._words.nbytes < self._memory:
            self._words = pa.concat_arrays([self._words, new_words])
            self._weights = np.concatenate([self._weights, weights[is_new]])
        return weights

    def _as_spelled(self, words: pa.Array) -> np.ndarray:
        weights = np.zeros(len(words))
        for chunk, block in self._landmarks.similarities(words):
            weights[chunk] = block @ self._coefficients
        return weights


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5), using only each row's full ``text``.

    All rows and other columns are preserved. A text that is null or has no words scores the same as neutral text.
    """
    scored = documents.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other label values and null or unknown ids are ignored, and conflicting labels resolve to toxic. Texts are
    deduplicated. If either class is missing or no word separates the classes, the model predicts the smoothed toxic
    rate for every text, which is below 0.5 when there are no labels.
    """
    sample = materialize(
        _sample_labelled_texts(documents, labels, config.sample_rows), "labelled-texts"
    )
    num_toxic, num_clean = sample.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    keywords = (
        _select_toxic_keywords(sample, config.cues, num_toxic / num_clean)
        if num_toxic and num_clean
        else {}
    )
    if not keywords:
        return ToxicityModel(
            config.kernel, bias=float(np.log((num_toxic + 1) / (num_clean + 2)))
        )

    model = _build_initial_model(keywords, config.kernel)
    negatives, landmarks = [], list(keywords)
    for _ in range(config.rounds):
        top_sentences = _find_most_toxic_sentences(sample, model).drop_null()
        negatives.append(top_sentences.filter(pc.invert(top_sentences["toxic"])))
        hard_negatives = [
            word
            for word in negatives[-1]["word"].unique().to_pylist()
            if word not in landmarks
        ]
        landmarks += hard_negatives[: config.lookalikes // config.rounds]
        sentences = (
            top_sentences.filter(top_sentences["toxic"])["sentence"].unique(),
            pa.concat_tables(negatives)["sentence"].unique(),
        )
        model = _fit_sentence_model(
            *sentences, LandmarkIndex(landmarks, config.kernel), config
        )

    model = replace(model, jitter=config.jitter)
    top_sentences = _find_most_toxic_sentences(sample, model)
    # Add false-positive words as zero-coefficient landmarks so they match themselves and are not seen as obfuscations.
    false_positives = (
        top_sentences.filter(~pc.field("toxic") & (pc.field("margin") >= 0))["word"]
        .drop_null()
        .unique()
    )
    return replace(
        model,
        landmarks=(*model.landmarks, *false_positives.to_pylist()),
        coefficients=model.coefficients + (0.0,) * len(false_positives),
        slope=fit_platt_slope(
            top_sentences["margin"].to_numpy(), top_sentences["toxic"].to_numpy()
        ),
    )


class _Sentences:
    """A batch of texts tokenized into sentences of lowercase alphanumeric words.

    A sentence ends at a line break, after a word ending in ``.``, ``!`` or ``?``, or after ``SENTENCE_WORDS`` words.

    Attributes:
        words: the ``vocabulary`` index of every word in the texts.
        bounds: the start offset of each sentence in ``words``, followed by the end offset of the last sentence.
        text: the index of the text that each sentence belongs to.
        texts: the number of texts.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        line_ids, token_ids, raw_vocabulary = arrays.tokenize_words(lines.flatten())
        is_sentence_start = np.zeros(len(token_ids), bool)
        is_sentence_start[1:] = pc.match_substring_regex(
            raw_vocabulary, r"[.!?]$"
        ).to_numpy(zero_copy_only=False)[token_ids[:-1]]
        is_sentence_start[arrays.find_run_starts(line_ids)] = True

        encoded = pc.replace_substring_regex(
            pc.utf8_lower(raw_vocabulary), r"[^\pL\pN]+", ""
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()[token_ids]
        is_word = (arrays.get_byte_lengths(encoded.dictionary) > 0)[word_ids]
        self.vocabulary = encoded.dictionary
        self.words = word_ids[is_word]
        self.texts = len(texts)

        starts = arrays.find_run_starts(
            np.cumsum(is_sentence_start, dtype=np.int32)[is_word]
        )
        chunk_counts = (
            np.diff(starts, append=len(self.words)) - 1
        ) // SENTENCE_WORDS + 1
        starts = (
            np.repeat(starts, chunk_counts)
            + arrays.concat_ranges(0, chunk_counts) * SENTENCE_WORDS
        )
        self.bounds = np.append(starts, len(self.words))
        self.text = arrays.get_parent_indices(lines.value_lengths().to_numpy())[
            line_ids[is_word][starts]
        ]

    def distinct_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return deduplicated (sentence, word) index pairs, so repeating a clean word cannot inflate the margin."""
        pairs = np.sort(
            arrays.get_parent_indices(np.diff(self.bounds)) << 32 | self.words
        )
        pairs = pairs[arrays.find_run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF


def _argmax_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each group. ``groups`` must be sorted in ascending order."""
    group_max = np.full(groups.max(initial=-1) + 1, -np.inf)
    np.maximum.at(group_max, groups, values)
    max_indices = np.flatnonzero(values == group_max[groups])
    return max_indices[arrays.find_run_starts(groups[max_indices])]


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_exprs(toxic="max(toxic) = 1")
    )
    toxic, clean = (
        doc_labels.filter(condition).orderBy(F.xxhash64("doc_id")).limit(sample_rows)
        for condition in ("toxic", "NOT toxic")
    )
    texts = documents.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    labelled = texts.join(F.broadcast(toxic.union(clean)), "doc_id")
    num_partitions = min(
        documents.sparkSession.sparkContext.defaultParallelism, sample_rows // 100 + 1
    )
    return (
        labelled.groupBy("text")
        .agg(*aliased_exprs(toxic="max(toxic)"))
        .repartition(num_partitions, F.xxhash64("text"))
    )


def _select_toxic_keywords(
    sample: DataFrame, count: int, class_ratio: float
) -> dict[str, float]:
    """Return words that are common in toxic texts and rare in clean ones, mapped to their purity scores.

    Selection is greedy, and each selected word down-weights the texts that contain it. This favours other toxic words
    over those that merely co-occur with a selected one, such as the words of a heavily duplicated text.
    """
    words_expr = r"array_distinct(split(regexp_replace(lower(text), r'[^\p{L}\p{N}\s]+', ''), r'\s+'))"
    purity_expr = (
        f"size(holders) / (size(holders) + clean * {max(class_ratio, 1) * 4}D + 2)"
    )
    candidates = (
        sample.selectExpr(
            "xxhash64(text) AS holder", "toxic", f"explode({words_expr}) AS word"
        )
        .filter("word != ''")
        .groupBy("word")
        .agg(
            *aliased_exprs(
                holders="collect_list(holder) FILTER (WHERE toxic)",
                clean="count_if(NOT toxic)",
            )
        )
        .filter(f"size(holders) > 2 * clean * {class_ratio}D")
        .selectExpr("word", "holders", f"pow({purity_expr}, 4) AS purity")
        .orderBy(F.desc(F.expr("size(holders) * purity")), "word")
        .limit(MAX_KEYWORD_CANDIDATES)
        .toArrow()
        .sort_by("word")
    )
    posting_lists = candidates["holders"].combine_chunks()
    word_ids = arrays.get_parent_indices(posting_lists.value_lengths().to_numpy())
    text_hashes, text_ids = np.unique(
        posting_lists.flatten().to_numpy(), return_inverse=True
    )
    purities = candidates["purity"].to_numpy().copy()
    text_weights = np.ones(len(text_hashes))
    keywords = {}
    for _ in range(min(count, len(candidates))):
        best = np.argmax(np.bincount(word_ids, text_weights[text_ids]) * purities)
        keywords[candidates["word"][best].as_py()] = float(purities[best])
        text_weights[text_ids[word_ids == best]] /= 2
        purities[best] = 0
    return keywords


def _build_initial_model(
    keywords: dict[str, float], kernel: SubsequenceKernel
) -> ToxicityModel:
    """Build a model that weights all strong keywords equally, so the sentences it selects also cover the rarer ones."""
    purities = np.array(list(keywords.values()))
    nystrom = LandmarkIndex(list(keywords), kernel).nystrom_map()
    coefficients = nystrom @ nystrom.T @ np.minimum(purities, purities.max() / 3)
    return ToxicityModel(kernel, tuple(keywords), tuple(coefficients.tolist()))


def _find_most_toxic_sentences(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    """Collect the most toxic sentence of each text in the size-limited sample, sorted by descending margin."""
    top_sentences = (
        sample.select("toxic", model.worst_sentence().alias("worst"))
        .select("toxic", "worst.*")
        .toArrow()
    )
    return top_sentences.sort_by([("margin", "descending"), ("sentence", "ascending")])


def _fit_sentence_model(
    toxic: pa.Array, clean: pa.Array, landmarks: LandmarkIndex, config: TrainingConfig
) -> ToxicityModel:
    obfuscated = pc.replace_substring_regex(toxic, r"(\S\S)(\S+)", r"\1x\2")
    # An empty negative example keeps the bias low, so a text is never classified as toxic just for lacking clean words.
    empty = pa.array([""], clean.type)
    groups = (
        (toxic, 1, 1),
        (obfuscated, 1, config.disguise_weight),
        (clean, -1, 1),
        (empty, -1, len(toxic)),
    )
    labels, sample_weights = (
        np.concatenate([np.full(len(group[0]), group[field]) for group in groups])
        for field in (1, 2)
    )

    sentences = _Sentences(pa.concat_arrays([group[0] for group in groups]))
    sentence_ids, word_ids = sentences.distinct_words()
    order = np.argsort(word_ids)
    word_ids = word_ids[order]
    rows = sentences.text[sentence_ids[order]]
    similarities = np.zeros((sentences.texts, len(landmarks.words)))
    for chunk, block in landmarks.similarities(sentences.vocabulary):
        pair_slice = slice(*np.searchsorted(word_ids, [chunk.start, chunk.stop]))
        for row, word_offset in zip(
            rows[pair_slice].tolist(), (word_ids[pair_slice] - chunk.start).tolist()
        ):
            similarities[row] += block[word_offset]

    nystrom = landmarks.nystrom_map()
    weights, bias = fit_svm(
        similarities @ nystrom, labels, sample_weights * config.cost
    )
    return ToxicityModel(
        config.kernel, tuple(landmarks.words), tuple((nystrom @ weights).tolist()), bias
    )
