"""Toxic documents by weak supervision.

No single sign proves that a text is toxic, so many weak voters look at it: words and word
stems that labelled toxic texts favour, and patterns such as shouting. A generative label
model then estimates from the votes on all documents how accurate each voter is and which
voters repeat each other, and gives every document a probability of being toxic. A linear
classifier learns these probabilities from all signs, not only the voters', and its score
is the result.

Texts are read twice: a bounded sample to learn the signs, then every document to find
them. All later steps work on the short lists of signs found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.llm.arrow_text import map_texts
from ridewire.sources.tables import cut_lineage

PATTERNS = {
    "<shouting>": re.compile(r"\b[A-Z]{4,}(?:[^\w]+[A-Z]{4,}){2}"),
    "<outcry>": re.compile(r"!{3}"),
    "<masked word>": re.compile(r"\b[A-Za-z]+[*@#$]{2}"),
    "<accusation>": re.compile(r"\b[Yy]ou(?:'re| are) (?:an?|such|so|all)\b"),
}
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)
# Texts looked at to learn signs, and documents to train the classifier on, at most about this many.
SAMPLE_DOCUMENTS = 20_000
MAX_SIGNS, MAX_VOTERS = 512, 96
MAX_RANKED = 20_000
# Least log-likelihood ratio between a sign and the label: chance gives it to one sign in 100,000.
MIN_ASSOCIATION = 20.0
# Above this correlation within toxic texts, two voters repeat each other.
MIN_REPEAT = 0.9
# Weight of all labelled texts against that of all documents in the label model.
LABEL_WEIGHT = 4.0
# Signs counted in a task before it hands the counts on.
MAX_COUNTED = 500_000


@dataclass(frozen=True)
class LabelModel:
    """How often each voter votes in toxic and in other texts, and how much of its vote is its own.

    Voters that abstain say nothing: most know one language only. Where all abstain, the
    share of toxic texts among such labelled ones stands in.
    """

    prior: float
    prior_without_votes: float
    toxic_rate: np.ndarray
    other_rate: np.ndarray
    own_share: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each row of a 0/1 matrix of votes."""
        weights = self.own_share * np.log(self.toxic_rate / self.other_rate)
        voted = _logistic(np.log(self.prior / (1 - self.prior)) + votes @ weights)
        return np.where(votes.any(axis=1), voted, self.prior_without_votes)


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over signs."""

    bias: float
    weights: np.ndarray


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def signs(text: str | None) -> set[str]:
    """The lower-case words of a text, the stems of longer words (with a hyphen) and the patterns it matches."""
    if not text:
        return set()
    words = {match.group() for match in WORD.finditer(text.lower())}
    stems = {f"{word[:n]}-" for n in STEM_LENGTHS for word in words if len(word) > n}
    return words | stems | {name for name, pattern in PATTERNS.items() if pattern.search(text)}


def _sample(table: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of a table, chosen by a hash of their key; all if there are fewer."""
    share = min(1.0, rows / max(1, table.count()))
    return table.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def learn_signs(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[list[tuple[str, int, int]], int, int]:
    """Signs that toxic texts favour, most telling first, and the numbers of toxic and other texts seen.

    ``labels`` has doc_id and toxic (1, 0 or null); about ``sample`` labelled texts are read. A
    sign comes with the numbers of toxic and other texts that hold it. The patterns are always among them.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(_sample(known, "doc_id", sample)), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            names = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_pydict({"sign": names, "others": [seen[0][s] for s in names], "toxics": [seen[1][s] for s in names]})

        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic > 0].update(signs(text.as_py()))
                seen[toxic > 0][""] += 1  # the number of texts
                if len(seen[0]) + len(seen[1]) > MAX_COUNTED:
                    yield flush()
                    seen = Counter(), Counter()
        yield flush()

    counted = texts.select("text", "toxic").mapInArrow(count, "sign string, others long, toxics long")
    counts = cut_lineage(counted.groupBy("sign").agg(F.sum("toxics").alias("toxics"), F.sum("others").alias("others")))
    total = counts.where("sign = ''").first()
    n_toxic, n_other = (total["toxics"], total["others"]) if total else (0, 0)
    if not n_toxic or not n_other:
        return [(name, 0, 0) for name in PATTERNS], n_toxic, n_other

    def part(seen: Column, group: int) -> Column:
        expected = (F.col("toxics") + F.col("others")) * (group / (n_toxic + n_other))
        absent, expected_absent = group - seen, group - expected
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0) + F.when(absent > 0, absent * F.log(absent / expected_absent)).otherwise(0)

    ratio = 2 * (part(F.col("toxics"), n_toxic) + part(F.col("others"), n_other))
    favoured = (F.col("toxics") * n_other > F.col("others") * n_toxic) & (ratio >= MIN_ASSOCIATION)
    is_pattern = F.col("sign").isin(*PATTERNS)
    ranked = counts.where((F.col("sign") != "") & (favoured | is_pattern)).orderBy(is_pattern.desc(), ratio.desc(), "sign").limit(MAX_RANKED)
    found, stems_of_found = {name: (name, 0, 0) for name in PATTERNS}, set()
    for sign, toxics, others in ranked.select("sign", "toxics", "others").collect():
        stems = {f"{sign[:n]}-" for n in STEM_LENGTHS if n < len(sign.rstrip("-"))}
        if len(found) < MAX_SIGNS and sign not in stems_of_found and not stems & found.keys():
            found[sign] = (sign, toxics, others)
            stems_of_found |= stems
    return list(found.values()), n_toxic, n_other


def find_signs(docs: DataFrame, names: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, signs): the positions in ``names`` of the signs that each row's whole text has; a null text has none."""
    place = {name: i for i, name in enumerate(names)}

    def run(texts: list[str | None]) -> dict[str, pa.Array]:
        return {"signs": pa.array([[place[s] for s in signs(t) & place.keys()] for t in texts], pa.list_(pa.int32()))}

    return map_texts(docs, run, "signs array<int>", id_col, text_col, as_bytes=False)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """0/1 matrix of the signs below ``width``, one row a document."""
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    places = lists.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), np.float32)
    matrix[rows[places < width], places[places < width]] = 1
    return matrix


def fit_label_model(
    found: DataFrame, labels: DataFrame, learned: list[tuple[str, int, int]], n_toxic: int, n_other: int, rounds: int = 3
) -> LabelModel:
    """Estimate the voters' accuracies and correlations from their votes on all documents.

    ``found`` has the ``signs`` of each document; the first ``MAX_VOTERS`` signs vote. Expectation
    maximisation starts at the rates seen in the labelled texts. Voters that repeat each other,
    such as a word and its stem, share one vote.
    """
    voters = learned[:MAX_VOTERS]
    size = len(voters)
    toxics, others = (np.array([v[i] for v in voters], float) for i in (1, 2))
    silent = found.where(~F.exists("signs", lambda sign: sign < size)).join(labels.where("toxic is not null"), "doc_id")
    n_silent, toxic_silent = silent.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    without_votes = (toxic_silent + 0.01) / (n_silent + 1)
    prior = (n_toxic + 1) / (n_toxic + n_other + 2)
    model = LabelModel(prior, without_votes, (toxics + 0.5) / (n_toxic + 1), (others + 0.5) / (n_other + 1), np.ones(size))
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: LabelModel = model) -> Iterator[pa.RecordBatch]:
            together, fired, counts = np.zeros((size, size)), np.zeros(size), np.zeros(2)
            for batch in batches:
                votes = _matrix(batch.column(0), size)
                toxic = model.posterior(votes)
                together += votes.T @ (votes * toxic[:, None])
                fired += votes.sum(axis=0)
                counts += len(votes), toxic.sum()
            sums = np.concatenate([together.ravel(), fired, counts])
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(sums), dtype=np.int32), "value": sums})

        sums = np.zeros(size * size + size + 2)
        for row in found.select("signs").mapInArrow(expect, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            sums[row["place"]] = row["value"]
        together, fired, (n, toxic) = sums[: size * size].reshape(size, size), sums[size * size : -2], sums[-2:]
        share = np.diag(together) / (toxic + 1e-9)
        spread = np.sqrt(share * (1 - share)) + 1e-9
        correlation = (together / (toxic + 1e-9) - np.outer(share, share)) / np.outer(spread, spread)
        # A label outweighs a guess, so the model can't drift away from what was labelled.
        weight = LABEL_WEIGHT * n / (n_toxic + n_other + 1)
        toxic_rate = (np.diag(together) + weight * toxics + 0.5) / (toxic + weight * n_toxic + 1)
        other_rate = (np.maximum(fired - np.diag(together), 0) + weight * others + 0.5) / (n - toxic + weight * n_other + 1)
        np.fill_diagonal(correlation, 1)
        repeats = np.where(correlation > MIN_REPEAT, correlation, 0)
        model = LabelModel((toxic + 1) / (n + 2), without_votes, toxic_rate, other_rate, 1 / repeats.sum(axis=1))
    return model


def train_classifier(found: DataFrame, n_signs: int, model: LabelModel, sample: int = SAMPLE_DOCUMENTS, ridge: float = 1.0) -> Classifier:
    """Logistic regression of the label model's probabilities on all signs, over about ``sample`` documents of ``found``."""
    lists = _sample(found, "doc_id", sample).select("signs").toArrow().column("signs").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    wide = np.hstack([_matrix(lists, n_signs), np.ones((len(lists), 1), np.float32)]).astype(np.float64)
    target = model.posterior(wide[:, : len(model.toxic_rate)])
    weights = np.zeros(n_signs + 1)
    weights[-1] = np.log(model.prior / (1 - model.prior))
    penalty = np.full(n_signs + 1, ridge)
    penalty[-1] = 1e-6
    for _ in range(25):  # Newton's method; it settles in far fewer steps
        score = _logistic(wide @ weights)
        slope = wide.T @ (target - score) - penalty * np.append(weights[:-1], 0)
        step = np.linalg.solve(wide.T @ (wide * (score * (1 - score))[:, None]) + np.diag(penalty), slope)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(float(weights[-1]), weights[:-1])


def score_documents(found: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score) for every row of ``found``; score lies between 0 and 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1), len(classifier.weights)) @ classifier.weights + classifier.bias
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_logistic(points), pa.float64())], names=["doc_id", "score"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "signs").mapInArrow(score, f"doc_id {kind}, score double")


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) marks some of the documents. Only rows of ``docs`` and ``labels``
    that satisfy ``learn_from``, a condition on doc_id, are learned from. Null and empty texts
    get the score of a text without any sign, equal texts get equal scores, and an empty table
    gives an empty result. Without labels of both kinds only the patterns vote.
    """
    chosen = F.lit(True) if learn_from is None else learn_from
    learned, n_toxic, n_other = learn_signs(docs.where(chosen), labels.where(chosen))
    found = cut_lineage(find_signs(docs, [sign for sign, _, _ in learned]))
    model = fit_label_model(found.where(chosen), labels.where(chosen), learned, n_toxic, n_other)
    return score_documents(found, train_classifier(found.where(chosen), len(learned), model))
