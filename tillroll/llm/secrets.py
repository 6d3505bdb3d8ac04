"""Scanning text for secrets: patterns propose findings, a random forest removes false ones.

Any long run of key-like characters with a digit or mixed case, any quoted value of an assignment,
any value assigned behind a telling word, and any private key block is a finding.  Key blocks, keys
with a known prefix and varied values behind a telling word are certain.  The forest judges the
others by their length, character transitions, dictionary coverage, path-like look and neighbouring
words.  It is trained on labelled findings.  Where nobody has labelled any, ``label_findings`` labels
those whose neighbours or form leave no doubt.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.quality import STOP_WORDS
from tillroll.session import checkpoint_root

_KEYLIKE = re.compile(r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}+={0,2}")
_ASSIGNED = re.compile(r"""[=:]\s{0,3}(["'])([^"'\s]{6,200})\1""")
_SECRET_WORDS = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i))|bearer", re.I)
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z0-9 ]*-----"
                        r"|(?:\s*[A-Za-z0-9+/=]{16,})*)")
_KNOWN_KEY = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w\-]{20,}"
                        r"|xox[abeoprs]-[A-Za-z0-9\-]{10,}|AIza[\w\-]{35}|[sr]k_live_[A-Za-z0-9]{16,}|sk-[\w\-]{20,}"
                        r"|eyJ[\w\-]{8,}\.eyJ[\w\-]{8,}\.[\w\-]+)")
_PLAIN_WORDS = frozenset((*STOP_WORDS, *"its these those he she they we you i a none null true false".split()))
_SEPARATOR = re.compile(r"[=:]>?")
_NAME = re.compile(r"""(?:[\w.\-]+ )?[\w.\-]+["'\]]{0,2}\s{0,3}$""")
_VALUE = re.compile(r"""\s{0,3}(?:(?:bearer|basic)\s+)?(?:(["'`])([^\n]+?)\1|((?:(?!&\w+=)[^\s"'`])+))""", re.I)
_HARMLESS_WORDS = re.compile(r"sha\d*|md5|commit|checksum|digest|hash|uuid|guid|revision|version|isbn|phone|order", re.I)
_DICTIONARY = re.compile("|".join(sorted({w for w in STOP_WORDS if len(w) > 2} | {
    "example", "sample", "test", "dummy", "change", "your", "null", "none", "true", "false", "http", "www", "user",
    "name", "file", "path", "image", "index", "page", "data", "tion", "ing", "ment"}, key=len, reverse=True)))
_CLASS = str.maketrans({c: k for k, cs in {"a": "abcdefghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                           "0": "0123456789"}.items() for c in cs})

FEATURES = ("length", "entropy", "transitions", "digits", "upper", "vowels", "dictionary", "path", "quoted",
            "secret_word", "harmless_word")
FINDING = "id long, start long, length long, certain boolean, features array<double>"
CONTEXT = 40


def features_of(value: str, before: str, after: str) -> list[float]:
    """What the forest sees of a finding, in the order of ``FEATURES``."""
    n, counts = len(value), Counter(value)
    classes = value.translate(_CLASS)
    before = before.rsplit("\n", 1)[-1]
    return [
        float(n), -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(a != b for a, b in zip(classes, classes[1:])) / n,
        classes.count("0") / n, classes.count("A") / n, sum(counts[c] for c in "aeiouAEIOU") / n,
        sum(map(len, _DICTIONARY.findall(value.lower()))) / n,
        float(value.count("/") + before.endswith(("/", ".", "@")) + after.startswith((".", "/", "@"))),
        float(before.endswith(('"', "'")) and after.startswith(('"', "'"))),
        float(bool(_SECRET_WORDS.search(before))), float(bool(_HARMLESS_WORDS.search(before)))]


def _told(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value, quoted or not, that is assigned to a name with a telling word.

    Unquoted common words are the rest of a sentence and no value.
    """
    for separator in _SEPARATOR.finditer(text):
        name = _NAME.search(text[max(0, separator.start() - CONTEXT):separator.start()])
        value = _VALUE.match(text, separator.end()) if name and _SECRET_WORDS.search(name.group()) else None
        if value and value.group(2):
            yield value.span(2)
        elif value and (bare := value.group(3).rstrip(",;.)]}>")) and bare.lower() not in _PLAIN_WORDS:
            yield value.start(3), value.start(3) + len(bare)


def _varied(value: str, features: list[float]) -> bool:
    """Whether a value behind a telling word cannot be a common word, a plain number or a reference."""
    seen = dict(zip(FEATURES, features))
    mixed = 0 < seen["digits"] < 1 or (len(value) >= 16 and 0 < seen["upper"] < 1 and seen["transitions"] > 0.2)
    return (mixed and seen["harmless_word"] == 0 and seen["dictionary"] < 0.4
            and seen["entropy"] > min(3.0, 0.8 * math.log2(len(value))) and not re.search(r"[(\[{<$]\w", value))


def find_candidates(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each possible secret, in characters, in order and without overlap.

    Kinds are "key" for a key block or a known prefix, "told" behind a telling word, else "".
    """
    spans = [(*m.span(), "key") for pattern in (_KEY_BLOCK, _KNOWN_KEY) for m in pattern.finditer(text)]
    spans += [(*span, "told") for span in _told(text)]
    spans += [(*m.span(), "") for m in _KEYLIKE.finditer(text) if re.search(r"\d|[a-z][A-Z]", m.group())]
    spans += [(*m.span(2), "") for m in _ASSIGNED.finditer(text)]
    last = 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1], ("key", "told", "").index(s[2]))):
        if start >= last:
            yield start, end, kind
            last = end


def _describe(text: str) -> Iterator[tuple[int, int, bool, list[float]]]:
    """Start, end, whether it is certainly a secret, and features of each finding."""
    for start, end, kind in find_candidates(text):
        value = text[start:end]
        seen = features_of(value, text[max(0, start - CONTEXT):start], text[end:end + CONTEXT])
        yield start, end, kind == "key" or (kind == "told" and _varied(value, seen)), seen


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every possible secret of every text: id, start, length, whether it is certain, features."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc.as_py(), start, end - start, certain, seen)
                    for doc, text in zip(batch.column(0), batch.column(1))
                    for start, end, certain, seen in _describe(text.as_py() or "")]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["id", "start", "length", "certain", "features"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, FINDING)


def label_findings(found: DataFrame) -> DataFrame:
    """The findings that need no judge, with ``label``: 1 for a secret, 0 for a false one.

    A key block, a key with a known prefix and a varied value assigned behind a word such as "token",
    quoted or not, are secrets.  Of the others, a value of digits alone, one made of dictionary words, a path, or one behind a word such as
    "commit" is not.
    """
    seen = {name: F.col("features")[i] for i, name in enumerate(FEATURES)}
    harmless = (seen["secret_word"] == 0) & ((seen["digits"] == 1) | (seen["dictionary"] > 0.5)
                                             | (seen["path"] > 1) | (seen["harmless_word"] > 0))
    label = F.when(F.col("certain"), 1.0).when(harmless, 0.0)
    return found.withColumn("label", label).where("label is not null")


class Forest:
    """A trained forest as plain arrays, to score findings inside tasks."""

    def __init__(self, trees: list[list[tuple[int, float, int, int, float]]]):
        self.trees = trees

    @classmethod
    def train(cls, labelled: DataFrame, trees: int = 20, depth: int = 5, max_rows: int = 20_000) -> Forest | None:
        """Fits on at most ``max_rows`` findings per label, chosen by hash; None if a label is missing."""
        order = F.xxhash64("id", "start")
        columns = labelled.select("label", array_to_vector("features").alias("features"), order.alias("order"))
        sample = (columns.where("label = 1").orderBy("order").limit(max_rows)
                  .union(columns.where("label = 0").orderBy("order").limit(max_rows)).drop("order").checkpoint())
        if sample.select("label").distinct().count() < 2:
            return None
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt").fit(sample)
        return cls([cls._nodes(tree._call_java("rootNode")) for tree in model.trees])

    @staticmethod
    def _nodes(root) -> list[tuple[int, float, int, int, float]]:
        """Rows of feature, threshold, left, right and prediction; feature -1 marks a leaf."""
        rows, waiting = [None], [(0, root)]
        while waiting:
            place, node = waiting.pop()
            if node.subtreeDepth() == 0:
                stats = node.impurityStats().stats()
                rows[place] = (-1, 0.0, 0, 0, stats[1] / max(stats[0] + stats[1], 1e-9))
            else:
                left, right = len(rows), len(rows) + 1
                rows += [None, None]
                rows[place] = (node.split().featureIndex(), node.split().threshold(), left, right, 0.0)
                waiting += [(left, node.leftChild()), (right, node.rightChild())]
        return rows

    def probability(self, features: list[float]) -> float:
        total = 0.0
        for tree in self.trees:
            feature, threshold, left, right, share = tree[0]
            while feature >= 0:
                feature, threshold, left, right, share = tree[left if features[feature] <= threshold else right]
            total += share
        return total / len(self.trees)


def _judge(forest: Forest | None, certain: bool, seen: list[float]) -> float:
    if certain:
        return 1.0
    return seen[FEATURES.index("secret_word")] if forest is None else forest.probability(seen)


def train_on_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Forest | None:
    """A forest trained on the findings of ``docs`` that ``label_findings`` can label."""
    checkpoint_root(docs.sparkSession)
    return Forest.train(label_findings(findings(docs, id_col, text_col)).checkpoint())


def scan_secrets(docs: DataFrame, forest: Forest | None, id_col: str = "doc_id", text_col: str = "text",
                 least: float = 0.5) -> DataFrame:
    """One row per finding: id, start, length, probability and ``is_secret``.

    ``start`` and ``length`` count characters.  Null and empty texts have no findings, and repeated
    rows repeat theirs; a null id is kept.  Without a forest, findings behind a telling word count
    as secrets.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = np.array([_judge(forest, *row) for row in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())], dtype=np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(chance), pa.array(chance >= least)],
                                             ["id", "start", "length", "probability", "is_secret"])
    scored = findings(docs, id_col, text_col).select("id", "start", "length", "certain", "features").mapInArrow(
        score, "id long, start long, length long, probability double, is_secret boolean")
    return scored.withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, forest: Forest | None, text_col: str = "text", mask: str = "[secret]",
                   least: float = 0.5) -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``; all else is unchanged."""
    def redact(text: str) -> str:
        parts, last = [], 0
        for start, end, certain, seen in _describe(text):
            if _judge(forest, certain, seen) >= least:
                parts += [text[last:start], mask]
                last = end
        return "".join([*parts, text[last:]]) if parts else text

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(redact, na_action="ignore")
    return docs.withColumn(text_col, redacted(text_col))
