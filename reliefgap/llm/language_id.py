"""Language identification of code-switched text with a conditional random field.

Every word gets scores from its affixes and character n-grams (hashed
weights) and from lexicons of frequent words; learned transition weights tie
neighbouring words together.  Forward-backward turns these into a
probability of each language for each word, in chains of ``CHAIN`` words.  A
document's language is the one with the largest mean probability over its
words, and that mean is the score.  How certain the words' labels are is told
apart from it: the mean of each word's largest probability, which stays high
in a text of several languages.

The field is fitted by gradient ascent on a bounded sample of labelled
documents (see ``fit``), laid end to end so that chains hold switches.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.llm.text import keyed, whole
from reliefgap.session import ship_package

CHAIN = 64
SLOTS = 1 << 16
#: Words in each language's lexicon.
LEXICON = 300
#: Words whose scores a task remembers; the memory starts anew beyond it.
REMEMBERED = 400_000
UNKNOWN = "und"


def ngram_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte bigrams and trigrams of marked words, and where each
    word's begin.  With the marks, the first and last are the affixes."""
    coded = [b"\x02%b\x03" % w.encode("utf-8", "replace") for w in words]
    size = np.fromiter(map(len, coded), np.int64, len(coded))
    text = np.frombuffer(b"".join(coded) + b"\0", np.uint8).astype(np.uint32)
    last = np.zeros(len(text) - 1, bool)
    last[np.cumsum(size) - 1] = True
    pair = text[:-1] * 257 + text[1:]
    triple = pair[:-1] * 263 + text[2:] * 31 + 7
    grams = np.stack([pair[:-1], triple], axis=1) * np.uint32(2654435761) >> np.uint32(16)
    keep = np.stack([~last[:-1], ~last[:-1] & ~last[1:]], axis=1)
    begin = (np.cumsum(size) - size)
    before = np.concatenate([[0], np.cumsum(keep.sum(axis=1))])
    return grams[keep].astype(np.int64), before[begin]


def marginals(scores: np.ndarray, used: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: scores (chain, word, label), which words
    are used, and transition weights.  Returns each word's label
    probabilities and the expected number of each transition."""
    chains, length, labels = scores.shape
    weight = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(change)
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        a = (ahead[:, t - 1] @ step) * weight[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        b = (back[:, t + 1] * weight[:, t + 1]) @ step.T
        back[:, t] = np.where(used[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
    chance = ahead * back
    chance /= chance.sum(axis=2, keepdims=True)
    into = back[:, 1:] * weight[:, 1:]
    norm = np.einsum("cti,ij,ctj->ct", ahead[:, :-1], step, into)
    moves = np.einsum("cti,ctj->ij", ahead[:, :-1] * (used[:, 1:] / norm)[..., None], into) * step
    return chance, moves


def in_chains(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lays sequences of rows out in chains; also which places are used and
    the sequence of each chain."""
    chains = -(-sizes // CHAIN)
    owner = np.repeat(np.arange(len(sizes)), chains)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
    place = number[:, None] * CHAIN + np.arange(CHAIN)
    used = place < sizes[owner][:, None]
    return np.where(used, rows[np.where(used, starts[owner][:, None] + place, 0)], -1), used, owner


@dataclass
class Field:
    """A fitted model."""

    languages: list[str]
    weights: np.ndarray  # (slot, language)
    lexicon: dict[str, int]  # word -> its row in member
    member: np.ndarray  # (row, lexicon), the last row for other words
    lexicon_weights: np.ndarray  # (lexicon, language)
    change: np.ndarray  # (from, to)

    def word_scores(self, words: list[str]) -> np.ndarray:
        slots, begin = ngram_slots(words)
        rows = np.fromiter((self.lexicon.get(w, -1) for w in words), np.int64, len(words))
        return np.add.reduceat(self.weights[slots], begin, axis=0) + self.member[rows] @ self.lexicon_weights


def sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int, characters: int) -> list:
    """Passages of the labelled documents with the lowest hashed ids."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col).cast("string")).alias("place"))
    first = (labelled.select(F.col("id").alias("picked"), "lang", "place")
             .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place", "picked")))
             .where(F.col("n") <= per_language).select("picked").distinct())
    start = F.pmod("place", F.greatest(F.length("text") - characters, F.lit(1))) + 1
    rows = labelled.join(F.broadcast(first), F.col("id") == F.col("picked"))
    passage = F.substring("text", start.cast("int"), F.lit(characters))
    return sorted((r.place, r.lang, r.text) for r in rows.select("place", "lang", passage.alias("text")).collect())


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = 250, characters: int = 1500, passes: int = 25) -> Field | None:
    """Fits the field on a passage of up to ``characters`` from up to
    ``per_language`` labelled documents of each language.

    Returns None if no document has both a text with words and a language.
    """
    passages = [(lang, text.lower().split()) for _, lang, text in sample(docs, id_col, text_col, lang_col, per_language, characters)]
    stream = [(w, lang) for lang, words in passages for w in words]
    if not stream:
        return None
    languages = sorted({lang for _, lang in stream})
    count = {lang: Counter() for lang in languages}
    for w, lang in stream:
        count[lang][w] += 1
    member: dict[str, np.ndarray] = {}
    for k, lang in enumerate(languages):
        for w, _ in sorted(count[lang].items(), key=lambda x: (-x[1], x[0]))[:LEXICON]:
            member.setdefault(w, np.zeros(len(languages)))[k] = 1
    n = len(languages)
    model = Field(languages, np.zeros((SLOTS, n)), {w: i for i, w in enumerate(member)},
                  np.array([*member.values(), np.zeros(n)]), np.zeros((n, n)), np.zeros((n, n)))

    words = list(dict.fromkeys(w for w, _ in stream))
    code = {w: i for i, w in enumerate(words)}
    rows = np.array([code[w] for w, _ in stream])
    truth = np.eye(n)[[languages.index(lang) for _, lang in stream]]
    places, used, _ = in_chains(np.arange(len(rows)), np.array([0]), np.array([len(rows)]))
    label = truth[places] * used[..., None]
    seen = np.einsum("cti,ctj->ij", label[:, :-1], label[:, 1:])
    slots, begin = ngram_slots(words)
    owner = np.repeat(np.arange(len(words)), np.diff([*begin, len(slots)]))
    lexicon = model.member[[model.lexicon.get(w, -1) for w in words]]
    sums = [np.full_like(x, 1e-8) for x in (model.weights, model.lexicon_weights, model.change)]
    for _ in range(passes):
        scores = np.add.reduceat(model.weights[slots], begin, axis=0) + lexicon @ model.lexicon_weights
        chance, moves = marginals(scores[rows][places] * used[..., None], used, model.change)
        error = (label - chance)[used]
        by_word = np.stack([np.bincount(rows, error[:, k], len(words)) for k in range(n)], axis=1)
        by_slot = np.stack([np.bincount(slots, by_word[owner, k], SLOTS) for k in range(n)], axis=1)
        for x, step, total in zip((model.weights, model.lexicon_weights, model.change), (by_slot, lexicon.T @ by_word, seen - moves), sums):
            step = step / len(rows) - 1e-6 * x
            total += step**2
            x += 0.1 * step / np.sqrt(total)
    return model


def identify(docs: DataFrame, model: Field | None, id_col: str = "doc_id", text_col: str = "text", runs: bool = False) -> DataFrame:
    """The id, ``lang_pred``, ``score`` and ``certainty`` of every document.

    Texts that are NULL or have no letter, and all texts if there is no
    model, get ``und``, score 0 and certainty 0.  ``runs`` adds the runs of words with
    the same most probable language: (lang, first word, words).
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pickle.dumps(model))
    run_type = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("start", T.LongType()), T.StructField("words", T.LongType())]))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("certainty", T.DoubleType()), *([T.StructField("runs", run_type)] if runs else [])])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = pickle.loads(shared.value)
        memory = _Memory(field)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                texts = [t.as_py() or "" for t in some.column(1)]
                langs, scores, certain, found = _label(memory, texts, runs)
                columns = [some.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(certain, pa.float64())]
                if runs:
                    columns.append(pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))))
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return docs.select(id_col, text_col).mapInArrow(label, schema)


class _Memory:
    """Scores of the words a task has met."""

    def __init__(self, field: Field | None):
        self.field = field
        self.code: dict[str, int] = {}
        self.scores = np.zeros((0, len(field.languages) if field else 0), np.float32)

    def rows(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.code]
        if new and len(self.code) + len(new) > REMEMBERED:
            self.code, self.scores, new = {}, self.scores[:0], list(dict.fromkeys(words))
        if new:
            at = len(self.code)
            if at + len(new) > len(self.scores):
                self.scores = np.concatenate([self.scores[:at], np.zeros((at + 2 * len(new), self.scores.shape[1]), np.float32)])
            self.scores[at:at + len(new)] = self.field.word_scores(new)
            self.code.update(zip(new, range(at, at + len(new))))
        code = self.code
        return np.array([code[w] for w in words], np.int64)


def _label(memory: _Memory, texts: list[str], runs: bool) -> tuple[list[str], list[float], list[float], list[list]]:
    field = memory.field
    langs, scores, certain, found = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    known = [i for i, t in enumerate(texts) if field and any(map(str.isalpha, t))]
    if not known:
        return langs, scores, certain, found
    words = [texts[i].lower().split() for i in known]
    sizes = np.array([len(w) for w in words])
    rows = memory.rows([w for ws in words for w in ws])
    places, used, owner = in_chains(rows, np.cumsum(sizes) - sizes, sizes)
    emission = memory.scores[places] * used[..., None]
    chance, _ = marginals(emission, used, field.change.astype(np.float32))
    share = np.zeros((len(known), len(field.languages)))
    np.add.at(share, owner, (chance * used[..., None]).sum(axis=1))
    share /= sizes[:, None]
    sure = np.bincount(owner, (chance.max(axis=2) * used).sum(axis=1), len(known)) / sizes
    for k, i in enumerate(known):
        langs[i], scores[i] = field.languages[int(share[k].argmax())], float(min(share[k].max(), 1.0))
        certain[i] = float(min(sure[k], 1.0))
    if runs:
        best = chance.argmax(axis=2)
        for k, i in enumerate(known):
            mine = best[owner == k][used[owner == k]]
            cut = np.flatnonzero(np.diff(mine, prepend=-1))
            found[i] = [{"lang": field.languages[mine[a]], "start": int(a), "words": int(b - a)} for a, b in zip(cut, [*cut[1:], len(mine)])]
    return langs, scores, certain, found


def keep_identified(docs: DataFrame, model: Field | None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents whose words have a language with at least that mean
    certainty, in however many languages; without a model, all with letters.

    Each row is judged by its own text, also where ids repeat.  Rows without
    an id stay.
    """
    if model is None:
        return docs.where(F.col(id_col).isNull() | whole(text_col).rlike(r"\p{L}"))
    rows = keyed(docs, id_col, text_col)
    rejected = (identify(rows, model, "key", "text").where((F.col("lang_pred") == UNKNOWN) | (F.col("certainty") < least))
                .where("key.id is not null").select(F.col("key").alias("rejected")).distinct())
    return rows.join(rejected, F.col("key") == F.col("rejected"), "left_anti").select("row.*")
