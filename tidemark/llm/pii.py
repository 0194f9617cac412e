"""Personal data, found by patterns and a skip-chain random field.

Patterns find what is certain. Everything else that looks a little like
personal data becomes a node of a conditional random field: neighbouring
mentions share one potential, and distant mentions that repeat or resemble
each other share another. Loopy message passing then makes labels agree
over the whole document, so a phone number written without its country code
is found where the full number also stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches
from tidemark.session import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# Mentions that may be personal data: number groups, and words around an @.
NUMBERS = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9])*")
WORDS = re.compile(r"[^\s]++")

TRAINING_DOCUMENTS = 2000
CANDIDATES = 4
SURROUNDINGS = 50
SURE = 0.8
ROUNDS = 12
AGREEMENT = 6.0


def passes_luhn(digits: str) -> bool:
    """The check sum that card numbers carry."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def certain(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of every match of the four patterns."""
    found = []
    done = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        before = text[done : match.start()]
        start = done + len(before.rstrip(LOCAL_PART))
        if start < match.start():
            found.append((0, start, match.end()))
        # A local part may reach back over a failed match's domain, never over an @.
        done = match.end() if start < match.start() else match.start() + 1
    if not DIGIT.search(text):
        return found
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((3, *match.span()))
    return found


@dataclass
class Mention:
    start: int
    end: int
    label: int | None  # known from a pattern
    shape: list[int]
    key: str  # equal for repeated and similar mentions


def shape(text: str, digits: str) -> list[int]:
    """Numbers of the features that describe a mention's form."""
    groups = len(re.findall(r"[0-9]+", text))
    return [
        0,
        1 + min(len(digits), 20),
        22 + min(groups, 6),
        29 + (digits == text),
        31 + ("@" in text),
        33 + ("." in text),
        35 + ("-" in text or "(" in text),
        37 + (16 <= len(digits) <= 19 and passes_luhn(digits)),
    ]


SHAPES = 39
SHAPE_FEATURES = 8


def mentions(text: str, known: list[tuple[int, int, int]]) -> list[Mention]:
    """All mentions of a text in order; those of ``known`` carry a label.

    Other numbers of up to six characters are no mentions: no kind of
    personal data is that short.
    """
    spans = [(start, end, kind) for kind, start, end in known]
    taken = sorted(spans)
    other = [m.span() for m in NUMBERS.finditer(text) if m.end() - m.start() > 6] if DIGIT.search(text) else []
    if "@" in text:
        other += [m.span() for m in WORDS.finditer(text) if "@" in m[0]]
    at = 0
    for start, end in sorted(other):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            spans.append((start, end, None))
    out = []
    for start, end, label in sorted(spans, key=lambda s: s[:2]):
        body = text[start:end]
        digits = re.sub(r"[^0-9]", "", body)
        key = body.partition("@")[0].lower() if "@" in body else digits[-10:] if len(digits) >= 7 else ""
        out.append(Mention(start, end, label, shape(body, digits), key))
    return out


@dataclass
class Graph:
    """Mentions of many documents: shapes, known labels and links."""

    shapes: np.ndarray
    labels: np.ndarray  # NONE + 1 where unknown
    links: np.ndarray  # pairs of mentions
    similar: np.ndarray  # whether a link joins similar mentions, not neighbours


def graph(documents: list[list[Mention]]) -> Graph:
    """Link each mention to the next one of its document and to the next
    similar one; links grow with the mentions, not with their pairs."""
    shapes, labels, links, similar = [], [], [], []
    for found in documents:
        last: dict[str, int] = {}
        for i, mention in enumerate(found):
            here = len(shapes)
            if i:
                links.append((here - 1, here))
                similar.append(False)
            if mention.key:
                if mention.key in last:
                    links.append((last[mention.key], here))
                    similar.append(True)
                last[mention.key] = here
            shapes.append(mention.shape)
            labels.append(NONE + 1 if mention.label is None else mention.label)
    return Graph(
        np.array(shapes, int).reshape(-1, SHAPE_FEATURES), np.array(labels, int), np.array(links, int).reshape(-1, 2), np.array(similar, bool)
    )


@dataclass
class RandomField:
    """Weights of shapes by label, and of label pairs over both link kinds."""

    shapes: np.ndarray
    pairs: np.ndarray  # [neighbouring or similar, label, label]

    def chances(self, g: Graph, rounds: int = ROUNDS) -> np.ndarray:
        """Label probabilities of every mention, by loopy message passing."""
        own = self.shapes[g.shapes].sum(axis=1)
        sure = g.labels <= NONE
        own[sure] = -50
        own[sure, g.labels[sure]] = 0
        n = len(g.links)
        source, target = np.concatenate((g.links, g.links[:, ::-1])).T.reshape(2, -1)
        pairs = self.pairs[np.tile(g.similar.astype(int), 2)]
        pairs[n:] = pairs[n:].transpose(0, 2, 1)
        back = np.concatenate((np.arange(n, 2 * n), np.arange(n)))
        messages = np.zeros((2 * n, len(LABELS)))
        for _ in range(rounds if n else 0):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + pairs
            top = sent.max(axis=1)
            sent = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            # Half of the old message keeps cycles from swinging.
            messages = 0.5 * messages + 0.5 * (sent - sent.mean(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def fit(g: Graph, steps: int = 300, rate: float = 0.5) -> RandomField:
    """Weights under which each mention's label is likeliest given its shape
    and the labels of those it is linked to.

    Labels are those of the patterns, or none. Without mentions all weights
    are 0 but for a preference for none.
    """
    field = RandomField(np.zeros((SHAPES, len(LABELS))), np.zeros((2, len(LABELS), len(LABELS))))
    field.shapes[0, NONE] = 3.0
    # Few documents repeat a mention, so agreement of similar mentions is the starting point.
    before = np.stack([np.zeros((len(LABELS), len(LABELS))), AGREEMENT * np.eye(len(LABELS))])
    field.pairs[:] = before
    n = len(g.labels)
    if not n:
        return field
    labels = np.minimum(g.labels, NONE)
    wanted = np.eye(len(LABELS))[labels]
    # Labels around each mention: before it, after it, similar before, similar after.
    around = np.zeros((n, 4, len(LABELS)))
    a, b = g.links.T
    np.add.at(around, (b, 2 * g.similar, labels[a]), 1)
    np.add.at(around, (a, 2 * g.similar + 1, labels[b]), 1)
    # A mention without a known label that resembles a known one is what the field shall decide: it teaches nothing.
    unknown = g.labels > NONE
    near_known = np.concatenate((a[g.similar & ~unknown[b]], b[g.similar & ~unknown[a]]))
    taught = np.ones((n, 1))
    taught[near_known[unknown[near_known]]] = 0
    rate_shapes, rate_pairs = np.full(field.shapes.shape, 1e-6), np.full(field.pairs.shape, 1e-6)
    for _ in range(steps):
        score = field.shapes[g.shapes].sum(axis=1)
        for kind in (0, 1):
            score += around[:, 2 * kind] @ field.pairs[kind] + around[:, 2 * kind + 1] @ field.pairs[kind].T
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - wanted) * taught / n
        step = np.zeros_like(field.shapes)
        np.add.at(step, g.shapes, error[:, None, :])
        step += 1e-4 * field.shapes
        rate_shapes += step**2
        field.shapes -= rate * step / np.sqrt(rate_shapes) * 0.2
        for kind in (0, 1):
            step = around[:, 2 * kind].T @ error + (around[:, 2 * kind + 1].T @ error).T + 1e-4 * (field.pairs[kind] - before[kind])
            rate_pairs[kind] += step**2
            field.pairs[kind] -= rate * step / np.sqrt(rate_pairs[kind]) * 0.2
    return field


def find(texts: list[str], field: RandomField) -> list[tuple[list, list]]:
    """For each whole text the certain spans and all spans, both as (kind
    number, start, end) by kind, then start."""
    known = [certain(text) for text in texts]
    found = [mentions(text, spans) for text, spans in zip(texts, known)]
    g = graph(found)
    chances = field.chances(g) if len(g.labels) else np.zeros((0, len(LABELS)))
    kind = chances[:, :NONE].argmax(axis=1) if len(chances) else chances
    at, out = 0, []
    for spans, marked in zip(known, found):
        more = [
            (int(kind[at + i]), m.start, m.end)
            for i, m in enumerate(marked)
            if m.label is None and chances[at + i, kind[at + i]] >= SURE
        ]
        at += len(marked)
        out.append((sorted(spans), sorted(spans + more)))
    return out


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS, surroundings: int = SURROUNDINGS) -> RandomField:
    """Fit the field on at most ``most`` documents that hold personal data,
    and on at most ``surroundings`` places of each.

    A hash threshold first thins the documents to about ``CANDIDATES`` times
    as many, whatever their number, so that the driver receives no more.
    """
    share = min(1.0, CANDIDATES * most / max(docs.count(), 1))
    thinned = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000)
    hinted = thinned.select("text").filter(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|[0-9][0-9 ().-]{5,}[0-9]"))
    texts = [row["text"] for row in _sample(hinted, most, surroundings)]
    return fit(graph([mentions(text, certain(text)) for text in texts]))


def _sample(texts: DataFrame, most: int, surroundings: int) -> list:
    """A bounded sample: each text stands by the surroundings of its numbers
    and addresses, so that long texts stay small on the driver. Those with
    the smallest hashes are taken, from anywhere in the text and in its order."""
    near = F.regexp_extract_all("text", F.lit(r"[^\n]{0,40}(?:@|[0-9]{2})[^\n]{0,60}"), F.lit(0))
    hashes = F.array_sort(F.transform("near", lambda x: F.xxhash64(x)))
    last = F.get(hashes, F.least(F.size("near"), F.lit(surroundings)) - 1)
    taken = F.filter(F.array_distinct("near"), lambda x: F.xxhash64(x) <= F.col("last"))
    # Cut down before the order is sought: no whole text leaves its task.
    places = texts.select(near.alias("near"), F.xxhash64("text").alias("order")).withColumn("last", last)
    return places.select(F.array_join(taken, "\n").alias("text"), "order").orderBy("order").limit(most).collect()


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """doc_id, certain and spans of every document, both strings of
    kind:start:end in code points, by kind, then start.

    Null texts are empty and hold nothing; repeated rows each keep theirs.
    An empty table gives an empty result.
    """
    field = train(docs, most)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find([t.as_py() or "" for t in batch.column(1)], field)
            columns = [pa.array([written(spans) for spans in part], pa.string()) for part in zip(*found)]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "certain", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), of_batches, f"doc_id {kind}, certain string, spans string")


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind; spans that overlap
    become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind.

    Null texts stay null, repeated rows stay, and so do all other columns.
    """
    field = train(docs, most)
    place = docs.columns.index("text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = find([t or "" for t in texts], field)
            clean = pa.array([t and masked(t, spans) for t, (_, spans) in zip(texts, found)], pa.string())
            yield batch.set_column(place, "text", clean)

    return map_batches(docs, of_batches, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.regexp_count("certain", F.lit(f"{kind}:")).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.col("certain").cast("binary"), 256).alias("base_sha256"),
        "spans",
    )
