"""Personal data in text: strict patterns, and a character network that finds what the patterns miss.

The patterns give e-mail addresses, IP addresses, card and phone numbers. A
bidirectional LSTM with CRF transitions learns from such spans and from looser
spellings of them. It reads every text in overlapping windows; each character
takes its label from the window in which it stands further from the edge.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.blocks import code_points, text_blocks

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)
WINDOW = 512
OVERLAP = 48
HIDDEN = 8
SYMBOLS = 132
LEARNING_WINDOW = 64
#: The network learns from the whole texts of at most this many documents, and from so many windows of them.
SAMPLE_DOCUMENTS = 1500
SAMPLE_WINDOWS = 40_000
#: Windows decoded at a time, which bounds the memory that a very long text takes.
DECODED = 4096

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, int]  # start, end, index in KINDS


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by start and kind: leftmost, not overlapping within a kind."""
    found: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free, 0))
        at = text.find("@", at + 1)
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append((m.start(), m.end(), 1))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), 2))
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def symbols(codes: np.ndarray) -> np.ndarray:
    """Input symbol of each code point: ASCII as it is, then one for other letters and one for the rest."""
    return np.where(codes < 128, codes, np.where(codes < 0x2000, 128, 129)).astype(np.int64)


class SpanNetwork:
    """Character-level bidirectional LSTM with CRF transitions."""

    def __init__(self, seed: int = 10):
        rng = np.random.default_rng(seed)
        self.p = {"out": rng.normal(size=(2 * HIDDEN, LABELS)) * 0.3, "bias": np.zeros(LABELS), "move": np.eye(LABELS)}
        for way in ("right", "left"):
            gates = rng.normal(size=(SYMBOLS, 4 * HIDDEN)) * 0.3
            gates[:, HIDDEN : 2 * HIDDEN] += 1  # remember at first
            self.p |= {f"in_{way}": gates, f"again_{way}": rng.normal(size=(HIDDEN, 4 * HIDDEN)) * 0.3}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _recur(self, inputs: np.ndarray, again: np.ndarray, table: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states [time, HIDDEN, window]. One tanh serves all gates: a sigmoid is a tanh of half its argument."""
        half = np.full(4 * HIDDEN, 0.5, np.float32)
        half[3 * HIDDEN :] = 1
        table, again = table * half, np.ascontiguousarray((again * half).T)
        one, a_half = np.float32(1), np.float32(0.5)
        h = c = np.zeros((HIDDEN, inputs.shape[1]), np.float32)
        out = np.empty((len(inputs), HIDDEN, inputs.shape[1]), np.float32)
        for t in range(len(inputs)):
            gates = again @ h
            gates += table.take(inputs[t], axis=0).T
            np.tanh(gates, out=gates)
            gates[: 3 * HIDDEN] += one  # twice the sigmoids
            enter, stay, leave, new = (gates[i * HIDDEN : (i + 1) * HIDDEN] for i in range(4))
            before, was = c, h
            c = stay * c
            c += enter * new
            c *= a_half
            shown = np.tanh(c)
            h = np.multiply(leave, shown, out=out[t])
            h *= a_half
            if keep is not None:
                keep.append(tuple(v.T for v in (was, before, enter / 2, stay / 2, leave / 2, new, shown)))
        return out

    def label_scores(self, inputs: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Score of each label [time, LABELS, window]."""
        right = self._recur(inputs, self.p["again_right"], self.p["in_right"], keep and keep["right"])
        left = self._recur(inputs[::-1], self.p["again_left"], self.p["in_left"], keep and keep["left"])[::-1]
        if keep:
            keep["states"] = np.concatenate([right, left], 1).transpose(0, 2, 1)
        out = self.p["out"].T
        return out[:, :HIDDEN] @ right + out[:, HIDDEN:] @ left + self.p["bias"][:, None]

    def decode(self, inputs: np.ndarray) -> np.ndarray:
        """Best label path of each window [time, window]."""
        values, move = self.label_scores(inputs), self.p["move"]
        for t in range(1, len(values)):  # values[t] becomes the score of the best path to each label
            best = values[t - 1][0] + move[0][:, None]
            for k in range(1, LABELS):
                np.maximum(best, values[t - 1][k] + move[k][:, None], out=best)
            values[t] += best
        path = np.zeros(inputs.shape, np.int8)
        path[-1] = values[-1].argmax(0)
        for t in range(len(values) - 1, 0, -1):
            came = values[t - 1]
            came += move.take(path[t], axis=1)
            path[t - 1] = came.argmax(0)
        return path

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log-likelihood of the label paths."""
        keep: dict = {"right": [], "left": []}
        scores, p = self.label_scores(inputs, keep).transpose(0, 2, 1), self.p
        steps, n = inputs.shape
        move = np.exp(p["move"])
        weight = np.exp(scores - scores.max(2, keepdims=True))
        ahead, behind = np.empty_like(weight), np.ones_like(weight)
        ahead[0] = weight[0] / weight[0].sum(1, keepdims=True)
        for t in range(1, steps):
            a = (ahead[t - 1] @ move) * weight[t]
            ahead[t] = a / a.sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            b = (behind[t + 1] * weight[t + 1]) @ move.T
            behind[t] = b / b.sum(1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(2, keepdims=True)
        g = {"move": np.zeros_like(move)}
        for t in range(1, steps):
            pair = ahead[t - 1][:, :, None] * move * (weight[t] * behind[t])[:, None, :]
            g["move"] += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        np.subtract.at(g["move"], (labels[:-1].ravel(), labels[1:].ravel()), 1)
        error = chance - np.eye(LABELS, dtype=np.float32)[labels]
        g["out"], g["bias"] = np.einsum("tnh,tnk->hk", keep["states"], error), error.sum((0, 1))
        d_states = error @ p["out"].T
        for way, x, d_out in (("right", inputs, d_states[:, :, :HIDDEN]), ("left", inputs[::-1], d_states[::-1, :, HIDDEN:])):
            again, d_gates = p[f"again_{way}"], np.zeros((steps, n, 4 * HIDDEN), np.float32)
            d_h = d_c = np.zeros((n, HIDDEN), np.float32)
            g[f"again_{way}"] = np.zeros_like(again)
            for t in range(steps - 1, -1, -1):
                was, before, enter, stay, leave, new, shown = keep[way][t]
                d_h = d_h + d_out[t]
                d_c = d_c + d_h * leave * (1 - shown**2)
                d_gates[t] = np.hstack([d_c * new * enter * (1 - enter), d_c * before * stay * (1 - stay),
                                        d_h * shown * leave * (1 - leave), d_c * enter * (1 - new**2)])
                g[f"again_{way}"] += was.T @ d_gates[t]
                d_h, d_c = d_gates[t] @ again.T, d_c * stay
            flat, hot = d_gates.reshape(-1, 4 * HIDDEN), x.ravel()
            g[f"in_{way}"] = np.stack([np.bincount(hot, flat[:, j], SYMBOLS) for j in range(4 * HIDDEN)], 1).astype(np.float32)
        return {k: v / n for k, v in g.items()}

    def learn(self, inputs: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 96, rate: float = 0.02) -> SpanNetwork:
        """Adam steps over windows [time, window] and their labels."""
        rng, moments = np.random.default_rng(2), {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            part = rng.integers(0, inputs.shape[1], batch)
            for k, g in self._gradients(inputs[:, part], labels[:, part]).items():
                a, b = moments[k]
                g = np.clip(g, -5, 5)
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                slower = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.p[k] -= (slower * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Labelled stretches of each text, whole texts in overlapping windows."""
        codes, starts = code_points(texts)
        x = np.concatenate([symbols(codes), np.zeros(WINDOW, np.int64)])
        stride = WINDOW - OVERLAP
        first = np.arange(0, max(len(codes) - OVERLAP, 1), stride)  # texts are separated by a 0, so windows may span them
        labels = np.zeros(len(x) + stride, np.int8)
        for i in range(0, len(first), DECODED):
            path = self.decode(x[first[i : i + DECODED] + np.arange(WINDOW)[:, None]])
            if i == 0:
                labels[: OVERLAP // 2] = path[: OVERLAP // 2, 0]
            middle = path[OVERLAP // 2 : OVERLAP // 2 + stride].T.ravel()
            labels[OVERLAP // 2 + i * stride :][: len(middle)] = middle
        labels[len(codes) :] = 0
        labels[starts[1:] - 1] = 0
        edge = np.flatnonzero(np.diff(labels, prepend=0))
        out: list[list[Span]] = [[] for _ in texts]
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
            if labels[a]:
                i = int(np.searchsorted(starts, a, "right")) - 1
                out[i].append((a - int(starts[i]), b - int(starts[i]), int(labels[a]) - 1))
        return out


def loosened(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """The text with its spans in a looser spelling that the patterns miss; ``turn`` picks the spelling."""
    parts, moved, last, size = [], [], 0, 0
    for a, b, k in spans:
        if a < last:
            continue
        span = text[a:b]
        if k == 0:
            span = [span, span.replace("@", " @ "), span.replace("@", " (at) "), span.replace("@", " [at] ")][turn % 4]
        elif k == 3:
            digits = "".join(_DIGITS.findall(span))
            split = f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}"
            span = [span, split, split.replace("(", "").replace(") ", "-"), "00" + digits][turn % 4]
        elif k == 2:
            digits = "".join(_DIGITS.findall(span))
            span = [span, ".".join(digits[i : i + 4] for i in range(0, len(digits), 4)), digits, span][turn % 4]
        parts += [text[last:a], span]
        size += a - last
        moved.append((size, size + len(span), k))
        size += len(span)
        last = b
    return "".join([*parts, text[last:]]), moved


def learning_windows(text: str, number: int) -> tuple[list[bytes], list[bytes]]:
    """Windows of a text and their labels, a byte per character: around its pattern spans, as they are and in looser spellings, and away from them.

    ``number`` varies where the windows lie.
    """
    inputs, labels, found = [], [], pattern_spans(text)
    for turn in range(4 if found else 1):
        changed, spans = loosened(text, found, turn)
        marks = np.zeros(max(len(changed), 1) + LEARNING_WINDOW, np.uint8)
        for a, b, k in spans:
            marks[a:b] = k + 1
        codes = symbols(code_points([changed.ljust(len(marks), "\0")])[0]).astype(np.uint8)
        starts = [max(0, a - 7 * (a + turn) % 30) for a, _, _ in spans]
        for s in starts + [(number * 977 + i * 211) % max(1, len(changed)) for i in range(2)]:
            inputs.append(codes[s : s + LEARNING_WINDOW].tobytes())
            labels.append(marks[s : s + LEARNING_WINDOW].tobytes())
    return inputs, labels


def learn_spans(inputs: list[bytes], labels: list[bytes]) -> SpanNetwork:
    """Learn from :func:`learning_windows`."""
    x, y = (np.frombuffer(b"".join(rows), np.uint8).reshape(-1, LEARNING_WINDOW).T for rows in (inputs, labels))
    return SpanNetwork().learn(x, y)


def plausible(text: str, span: Span) -> bool:
    """Whether a span found by the network can be of its kind: enough digits, a valid card number, or parts of an address."""
    a, b, k = span
    found = text[a:b]
    digits = "".join(_DIGITS.findall(found))
    if k == 0:
        return bool(re.fullmatch(r"[\w.%+-]+ ?(?:@|[(\[] ?at ?[)\]]) ?[\w-]+(?:\.[\w-]+)+", found))
    if k == 1:
        parts = re.split(r"\D+", found.strip(" ."))
        return len(parts) == 4 and all(p and int(p[-4:]) <= 255 for p in parts)
    if k == 2:
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 and bool(re.fullmatch(r"(?:00|[+(]|\d+[ .-])[\d ().-]+", found))


def all_spans(texts: list[str], network: SpanNetwork | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and these with the network's plausible spans that touch none of them."""
    out = []
    for text, more in zip(texts, network.spans(texts) if network and texts else [[] for _ in texts], strict=True):
        base = pattern_spans(text)
        added = []
        for a, b, k in more:
            while a < b and text[a] in " .,;:":
                a += 1
            while b > a and text[b - 1] in " .,;:":
                b -= 1
            cut = text[a - 1 : a].isalnum() or text[b : b + 1].isalnum()
            if b > a and not cut and all(b <= s or e <= a for s, e, _ in base) and plausible(text, (a, b, k)):
                added.append((a, b, k))
        out.append((base, sorted(base + added, key=lambda s: (s[0], s[2])) if added else base))
    return out


def trained_network(docs: DataFrame) -> SpanNetwork | None:
    """Learn from whole texts of up to ``SAMPLE_DOCUMENTS`` documents with likely spans, chosen by a hash of their ids.

    Ids are chosen first, so only these documents' texts are read again, and
    tasks cut them into windows: the driver gets up to ``SAMPLE_WINDOWS`` windows of 64 characters.
    """
    order = F.xxhash64("doc_id")
    likely = docs.where(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|[0-9]{3}") & F.col("doc_id").isNotNull())
    chosen = likely.select("doc_id").orderBy(order, "doc_id").limit(SAMPLE_DOCUMENTS).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            for i, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                inputs, labels = learning_windows(text, i)
                yield pa.record_batch([pa.array(inputs, pa.binary()), pa.array(labels, pa.binary())], names=["input", "labels"])

    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text")  # at most SAMPLE_DOCUMENTS ids
    windows = sample.mapInArrow(cut, "input binary, labels binary")
    rows = windows.orderBy(F.xxhash64("input", "labels"), "input", "labels").limit(SAMPLE_WINDOWS).collect()
    return learn_spans(*map(list, zip(*rows, strict=True))) if any(any(r.labels) for r in rows) else None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns doc_id; n_email, n_ip, n_card, n_phone (pattern spans of each
    kind); base_sha256 (digest of the written pattern spans); spans (written,
    with those that the network adds). Offsets count code points. A null or
    empty text has no spans. Repeated rows are treated alike; an empty table
    gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    network = trained_network(docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            both = all_spans(texts, network)
            counts = [pa.array([sum(s[2] == k for s in base) for base, _ in both], pa.int64()) for k in range(len(KINDS))]
            yield pa.record_batch([
                batch.column("doc_id"), *counts,
                pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in both], pa.string()),
                pa.array([written(every) for _, every in both], pa.string()),
            ], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.mapInArrow(found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, such as ``[EMAIL]``; null texts stay null.

    All columns are kept; ``n_chars``, where there is one, follows the new text.
    """
    network = trained_network(docs.select(F.col("doc_id").cast("long"), "text"))

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            changed = []
            for text, (_, spans) in zip(texts, all_spans(texts, network), strict=True):
                parts, last = [], 0
                for a, b, k in spans:
                    if a >= last:
                        parts += [text[last:a], f"[{KINDS[k].upper()}]"]
                    last = max(last, b)
                changed.append("".join([*parts, text[last:]]))
            valid = batch.column("text").is_valid().to_pylist()
            columns = {n: batch.column(n) for n in batch.schema.names}
            columns["text"] = pa.array([t if v else None for t, v in zip(changed, valid, strict=True)], pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(t) if v else None for t, v in zip(changed, valid, strict=True)], columns["n_chars"].type)
            yield pa.record_batch(columns)

    return docs.mapInArrow(masked, docs.schema)
