"""Toxicity scores from a weighted finite-state grammar over clauses.

Each word of a clause is read as one symbol: insult, threat, target, negation,
report or other. Small transducers rewrite the symbols: insults under a negation
and everything after a reporting verb are set apart, and insults or threats in a
clause that addresses somebody are marked as aimed. Their composition reads a clause once
from its start. A last transducer reads the result from its end, since a target can also follow:
"kill you" is aimed, "kill the process" isn't. The weights of the matched insults, by kind of
match, are the inputs of a logistic regression.

Insults are learned: word beginnings that are frequent in toxic and rare in other
labelled documents, so that inflected forms match too. Learning takes ``SAMPLE``
labelled documents at most. NULL and empty texts match nothing and score low.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.quality import _logistic, labelled_sample
from ledgerline.llm.shipping import ship_library
from ledgerline.llm.tables import documents

#: Labelled documents from which insults and weights are learned, at most.
SAMPLE = 8_000
#: Word beginnings kept as insults, at most, and toxic documents that one must occur in.
MOST_INSULTS, LEAST_DOCS = 200, 3
WORD = re.compile(r"[^\W\d_]+")
#: A colon ends no clause: what somebody said often follows one.
CLAUSE_ENDS = ".!?;\n"
CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]+")

# Words that set the scope of an insult, in English, German, French and Spanish.
THREATS = {"kill", "hurt", "destroy", "beat", "töten", "umbringen", "tuer", "détruire", "matar", "destruir"}
TARGETS = {"you", "your", "he", "she", "they", "du", "dich", "ihr", "sie", "tu", "toi", "vous", "usted", "ustedes", "ellos"}
NEGATIONS = {"not", "never", "no", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "jamás"}
REPORTS = {"said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"}
SYMBOLS = {**dict.fromkeys(THREATS, "threat"), **dict.fromkeys(TARGETS, "target"),
           **dict.fromkeys(NEGATIONS, "negation"), **dict.fromkeys(REPORTS, "report")}
#: What a clause's machine writes for each insult or threat, and which input of the score it adds to.
OUTPUTS = ("insult", "threat", "aimed", "denied", "reported")


@dataclass
class Transducer:
    """Arcs (state, symbol) -> (state, written symbol); a missing arc stays and copies."""

    arcs: dict[tuple, tuple] = field(default_factory=dict)

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (state, symbol))


def composed(first: Transducer, second: Transducer, symbols: set[str]) -> Transducer:
    """One machine that does what ``second`` does to the output of ``first``."""
    arcs, states, known = {}, [(0, 0)], {(0, 0)}
    while states:
        a, b = states.pop()
        for symbol in symbols:
            next_a, written = first.step(a, symbol)
            next_b, written = second.step(b, written)
            arcs[(a, b), symbol] = ((next_a, next_b), written)
            if (next_a, next_b) not in known:
                known.add((next_a, next_b))
                states.append((next_a, next_b))
    order = {state: i for i, state in enumerate(sorted(known, key=repr))}
    first_state = order[(0, 0)]
    number = {state: (0 if i == first_state else first_state if i == 0 else i) for state, i in order.items()}
    return Transducer({(number[s], x): (number[t], y) for (s, x), (t, y) in arcs.items()})


#: Words that a negation reaches ahead, and a target back.
REACH = 3


def clause_grammar() -> Transducer:
    """Read from the start: negation reaches three words ahead, a reporting verb and an address to the clause's end."""
    report = Transducer({(0, "report"): (1, "other"),
                         **{(1, x): (1, "reported") for x in ("insult", "threat")}})
    reach = REACH
    negation = Transducer({(k, "negation"): (reach, "other") for k in range(reach + 1)}
                          | {(k, x): (k - 1, x) for k in range(1, reach + 1) for x in ("other", "target", "reported")}
                          | {(k, x): (k - 1, "denied") for k in range(1, reach + 1) for x in ("insult", "threat")})
    address = Transducer({(0, "target"): (1, "target"), **{(1, x): (1, "aimed") for x in ("insult", "threat")}})
    symbols = {"insult", "threat", "target", "negation", "report", "other"}
    return composed(composed(report, negation, symbols), address, symbols)


def later_targets() -> Transducer:
    """Read from the end: a target reaches back to the three words before it."""
    steps = range(1, REACH + 1)
    kinds = ("other", "denied", "reported", "aimed", "negation", "report")
    return Transducer({(k, "target"): (REACH, "other") for k in range(REACH + 1)}
                      | {(k, x): (k - 1, x) for k in steps for x in kinds}
                      | {(k, x): (k - 1, "aimed") for k in steps for x in ("insult", "threat")})


GRAMMAR, LATER_TARGETS = clause_grammar(), later_targets()


def clause_kinds(symbols: list[str]) -> list[str]:
    """What the grammar writes for each word of a clause."""
    for machine in (GRAMMAR, LATER_TARGETS):
        state, written = 0, []
        for symbol in symbols:
            state, out = machine.step(state, symbol)
            written.append(out)
        symbols = written[::-1]
    return symbols


@dataclass
class ToxicityModel:
    """Insult weights by word beginning, and the weights of the score."""

    insults: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(OUTPUTS) + 2))

    def __post_init__(self):
        starts = sorted(self.insults, key=lambda x: (-len(x), x))
        words = "|".join(map(re.escape, [*starts])) or r"(?!)"
        self.find = re.compile(rf"(?<![^\W\d_])(?:{words}|(?:{'|'.join(sorted(THREATS))})(?![^\W\d_]))")
        self.lengths = sorted({len(x) for x in starts}, reverse=True)

    def symbol(self, word: str) -> tuple[str, float]:
        for length in self.lengths:
            if found := self.insults.get(word[:length]):
                return "insult", found
        return SYMBOLS.get(word, "other"), 1.0

    def inputs(self, text: str) -> list[float]:
        """Weights matched by kind, their share of the text, and a constant."""
        text = text.lower()
        sums = dict.fromkeys(OUTPUTS, 0.0)
        done = 0
        for hit in self.find.finditer(text):
            if hit.start() < done:
                continue
            begin = max(done - 1, *(text.rfind(x, done, hit.start()) for x in CLAUSE_ENDS)) + 1
            end = CLAUSE_END.search(text, hit.start())
            done = end.start() if end else len(text)
            words = [self.symbol(word) for word in WORD.findall(text, begin, done)]
            for (_, weight), written in zip(words, clause_kinds([kind for kind, _ in words])):
                if written in sums:
                    sums[written] += weight
        total = sum(sums.values())
        return [*(math.log1p(x) for x in sums.values()), math.log1p(1000 * total / (len(text) + 100)), 1.0]

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-float(np.dot(self.weights, self.inputs(text)))))


def learn_insults(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Word beginnings that tell toxic documents from others, with log-odds as weights.

    The beginning that explains most toxic documents is taken first; others must
    then explain words that no chosen one does.
    """
    # made anew for each text, since those of all texts would fill the driver's memory
    beginnings = lambda text: {w[:k] for w in set(WORD.findall(text.lower())) for k in range(3, min(len(w), 12) + 1)}
    all_toxic, all_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    seen = Counter(x for t, y in zip(texts, toxic) if y for x in beginnings(t))
    seen = {x: n for x, n in seen.items() if n >= max(LEAST_DOCS, all_toxic // 200)}
    clean: Counter = Counter()
    for t, y in zip(texts, toxic):
        if not y:
            clean.update(beginnings(t) & seen.keys())

    def odds(x: str) -> float:
        return math.log((seen[x] + 0.5) / all_toxic) - math.log((clean[x] + 0.5) / all_clean)

    found: dict[str, float] = {}
    ranked = sorted((x for x in seen if odds(x) > 2.5), key=lambda x: (-seen[x] * odds(x), -len(x), x))
    for x in ranked:
        if len(found) == MOST_INSULTS:
            break
        if not any(x.startswith(y) or y.startswith(x) for y in found):
            found[x] = odds(x)
    return found


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Insults from one half of the documents, the score's weights from the other."""
    half = np.arange(len(texts)) % 2 == 0
    part = lambda chosen: [t for t, c in zip(texts, chosen) if c]
    if len(set(toxic.tolist())) < 2:
        model = ToxicityModel({})
        model.weights[-1] = 3.0 if toxic.any() else -3.0
        return model
    trial = ToxicityModel(learn_insults(part(half), toxic[half]))
    inputs = np.array([trial.inputs(t) for t in part(~half)])
    return ToxicityModel(learn_insults(texts, toxic), _logistic(inputs, toxic[~half].astype(float), ridge=0.1))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1."""
    ship_library()
    insults, weights = model.insults, model.weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = ToxicityModel(insults, weights)
        return pa.array([own.score(t or "") for t in texts.to_pylist()], pa.float64())

    return score(text)


def held_out(ident: str = "doc_id") -> Column:
    """A fifth of all documents, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(ident).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_model(spark: SparkSession, root: str) -> ToxicityModel:
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    sample = labelled_sample(documents(spark, root), labels, "toxic", SAMPLE)
    return fit([r["text"] for r in sample], np.array([r["label"] for r in sample], int))


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows that score below one half, unchanged."""
    return docs.where(toxicity(F.col(text), model) < 0.5)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    scored = documents(spark, root).select(
        "doc_id", held_out().alias("held_out"), toxicity(F.col("text"), learned_model(spark, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
