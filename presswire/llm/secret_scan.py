"""Find secrets in texts: by exact rules, and by a small convolutional network over further candidates.

The rules find assigned values, access key ids and long hexadecimal runs; what
they find always counts.  Every other long run of token characters is a
candidate.  The network reads its characters and those around it, and adds the
candidates whose calibrated probability reaches a threshold, which is set so
that it recalls a stated part of the known findings.

Texts rarely say which of their runs are secrets.  So the network also learns
from invented credentials of kinds that the rules don't know, planted between
the words of real texts, against names and paths made of those words.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
KEYWORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# All access key ids and hexadecimal runs that count lie in such a run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")

AROUND, INSIDE = 24, 48
WIDTH, FILTERS = 5, 16
# Findings to learn from, and texts to look for them in.
MAX_FINDINGS, MAX_TEXTS = 6_000, 20_000
RECALL = 0.98
# What invented credentials are made of.
LETTERS_DIGITS = string.ascii_letters + string.digits
ALPHABETS = (LETTERS_DIGITS, LETTERS_DIGITS + "+/", LETTERS_DIGITS + "-_", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits)
PLACE = 2
CHANNELS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "0123456789abcdef", "aeiouAEIOU",
            "\"'`:=", "+/_.-", " \t\n\r")


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Rule findings as (start, kind, end) in order, and the candidates that overlap none of them."""
    found, runs = [], [m.span() for m in LONG_RUN.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    for start, end in runs:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, start, end) if m.end() - m.start() >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
    found.sort()
    # A run is free if all findings that begin before its end also end before its start.
    starts, last = [start for start, _, _ in found], [0, *accumulate((end for _, _, end in found), max)]
    return found, [(s, e) for s, e in runs if last[bisect_left(starts, e)] <= s]


def window(text: str, start: int, end: int) -> str:
    """At most ``INSIDE`` characters of a candidate, with their surroundings at fixed places."""
    return text[max(0, start - AROUND):start].rjust(AROUND, "\0") + text[start:end].ljust(INSIDE, "\0") + text[end:end + AROUND].ljust(AROUND, "\0")


def windows_of(text: str, start: int, end: int) -> list[str]:
    """Windows that cover a whole candidate; those of a long one overlap by half."""
    last = max(start, end - INSIDE)
    return [window(text, at, min(at + INSIDE, end)) for at in [*range(start, last, INSIDE // 2), last]]


def _encode(windows: list[str]) -> np.ndarray:
    """One row per window, with a channel for each character class and one for the candidate itself."""
    table = np.zeros((256, len(CHANNELS) + 1), np.float32)
    for k, chars in enumerate(CHANNELS):
        table[[ord(c) for c in chars], k] = 1
    codes = np.frombuffer("".join(windows).encode("latin-1", "replace"), np.uint8).reshape(len(windows), -1)
    x = table[codes]
    x[:, AROUND:AROUND + INSIDE, -1] = codes[:, AROUND:AROUND + INSIDE] > 0
    return x


@dataclass
class Detector:
    """Weights of the network, and the line and threshold that turn its output into a decision."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        patches = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).reshape(len(x), x.shape[1] - WIDTH + 1, -1)
        active = np.maximum(patches @ self.filters + self.bias, 0)
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1), np.ones((len(x), 1))], axis=1)
        return patches, active, pooled, pooled @ self.weights

    def probability(self, windows: list[str]) -> np.ndarray:
        logits = [self.forward(_encode(windows[i:i + 256]))[3] for i in range(0, len(windows), 256)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate([np.zeros(0), *logits]) + self.shift, -50, 50)))


def train_detector(windows: list[str], labels: np.ndarray, recall: float = RECALL, epochs: int = 12, seed: int = 7) -> Detector:
    """Fit the network on labelled findings; a fifth of them calibrates it and sets the threshold.

    Without findings of both kinds there is nothing to learn, and the detector
    adds no candidate.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=float)
    size = len(CHANNELS) + 1
    net = Detector(rng.normal(0, 0.2, (WIDTH * size, FILTERS)), np.zeros(FILTERS), np.zeros(2 * FILTERS + 1))
    order = rng.permutation(len(labels))
    checked, learned = order[:len(order) // 5], order[len(order) // 5:]
    if min(labels[checked].sum(), (1 - labels[checked]).sum(), labels[learned].sum(), (1 - labels[learned]).sum(), 1) < 1:
        net.threshold = 2.0
        return net
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (net.filters, net.bias, net.weights)]
    step = 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(learned), max(1, len(learned) // 64)):
            step += 1
            patches, active, pooled, logit = net.forward(_encode([windows[i] for i in at]))
            error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels[at]) * weight[at] / len(at)
            back = error[:, None] * net.weights[None]
            slope = np.repeat(back[:, None, FILTERS:2 * FILTERS] / active.shape[1], active.shape[1], axis=1)
            np.put_along_axis(slope, active.argmax(axis=1)[:, None], np.take_along_axis(
                slope, active.argmax(axis=1)[:, None], axis=1) + back[:, None, :FILTERS], axis=1)
            slope *= active > 0
            gradients = (np.einsum("npc,npf->cf", patches, slope, optimize=True), slope.sum(axis=(0, 1)), pooled.T @ error)
            for value, gradient, (first, second) in zip((net.filters, net.bias, net.weights), gradients, moments, strict=True):
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient**2 - second)
                value -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    logit = net.forward(_encode([windows[i] for i in checked]))[3]
    for _ in range(200):  # a logistic line through the outputs makes them probabilities
        error = 1 / (1 + np.exp(-np.clip(net.slope * logit + net.shift, -50, 50))) - labels[checked]
        net.slope -= 0.05 * float((error * logit).mean())
        net.shift -= 0.05 * float(error.mean())
    known = net.probability([windows[i] for i in checked if labels[i]])
    net.threshold = float(np.quantile(known, 1 - recall, method="lower"))
    return net


def invented_credential(rng: random.Random) -> str:
    """Random characters, alone, after a short prefix or in several parts, as keys and signed tokens have them."""
    alphabet, parts = rng.choice(ALPHABETS), rng.choice((1, 1, 1, 3))
    body = ".".join("".join(rng.choices(alphabet, k=rng.randint(24, 64) // parts)) for _ in range(parts))
    prefix = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 4))) + rng.choice("_-")
    return rng.choice(("", prefix)) + body + rng.choice(("", "", "=="))


def harmless_run(words: list[str], rng: random.Random) -> str:
    """A long run such as file names, paths and compounds are: words, some with a short number."""
    parts: list[str] = []
    while sum(map(len, parts)) < 20:
        parts.append(rng.choice(words) if rng.random() < 0.85 else str(rng.randint(1, 2030)))
    return rng.choice(("-", "_", "/", ".", "", "")).join(parts)


def practice_findings(places: list[str], seed: int = 11) -> list[tuple[str, int]]:
    """Windows with 1 for a planted credential and 0 for a harmless run, one of each for a place in a text.

    A place is the ``AROUND`` characters before it and some text after it.
    """
    rng, found = random.Random(seed), []
    for place in places:
        before, after = place[:AROUND], place[AROUND:]
        words = re.findall("[A-Za-z]+", after)
        for secret, value in ((1, invented_credential(rng)), (0, harmless_run(words, rng) if words else "")):
            if value:
                found += [(part, secret) for part in windows_of(f"{before}{value} {after}", AROUND, AROUND + len(value))[:1]]
    return found


def labelled_findings(docs: DataFrame, text_col: str = "text", max_texts: int = MAX_TEXTS,
                      max_findings: int = MAX_FINDINGS) -> tuple[list[str], np.ndarray]:
    """Findings to learn from: what the rules find and what is planted is a secret, other candidates are not.

    A candidate counts by its most suspicious window, so each secret gives one
    window, which it reaches at least, and other candidates give all of theirs.
    They come from at most about ``max_texts`` texts, chosen by a hash.  Each is
    given twice, with and without its surroundings, so that the network learns
    what a secret looks like where no keyword stands before it.
    """
    texts = docs.select(F.col(text_col).alias("text")).dropna()
    part = min(1.0, max_texts / max(texts.count(), 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found, others = scan(text)
                values = [LONG_RUN.search(text, start, end) for start, _, end in found]
                rows += [(windows_of(text, *m.span())[0], 1) for m in values if m]
                rows += [(part, 0) for span in others for part in windows_of(text, *span)]
                if gap := re.compile(r"\s(?=\S)").search(text, len(text) // 2):
                    rows.append((text[max(0, gap.end() - AROUND):gap.end()].rjust(AROUND, "\0") + text[gap.end():gap.end() + 5 * AROUND], PLACE))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())],
                                             ["window", "secret"])

    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(part * 1_000_000) + 1))
    found = sample.mapInArrow(find, "window string, secret int").distinct()
    each = [found.filter(F.col("secret") == k).orderBy(F.xxhash64("window"), "window").limit(max_findings // 4).collect() for k in (0, 1, PLACE)]
    rows = [(row.window, row.secret) for part in each[:2] for row in part] + practice_findings([row.window for row in each[2]])
    alone = ["\0" * AROUND + part[AROUND:AROUND + INSIDE] + "\0" * AROUND for part, _ in rows]
    return [part for part, _ in rows] + alone, np.array([secret for _, secret in rows] * 2)


def find_secrets(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, an array of kind, start and end in characters, by start and then kind.

    It replaces a column of that name.  A null or empty text has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(detector)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        spans, asked = [], []
        for i, text in enumerate(texts):
            body = text.as_py() or ""
            found, others = scan(body)
            spans.append(found)
            asked += [(i, span, part) for span in others for part in windows_of(body, *span)]
        sure = sent.value.probability([part for _, _, part in asked]) >= sent.value.threshold
        for i, (start, end) in {(i, span) for (i, span, _), added in zip(asked, sure, strict=True) if added}:
            spans[i].append((start, 3, end))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(row)] for row in spans], kind)

    return docs.withColumn("secrets", find(F.col(text_col)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by rule, a digest of the rules' findings, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_detector(*labelled_findings(docs))).select("doc_id", "secrets")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(k) for k in KINDS[:3]], F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), number("model"))
