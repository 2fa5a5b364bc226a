"""Personal data in texts: fixed patterns, and a character-level bidirectional LSTM with a CRF.

The network reads texts in overlapping windows, each character taking the scores of the
window in which it stands further from the edge, and a text is decoded as one sequence.
All four kinds hold a digit, an "@" or a written-out "at" or "dot". Reading starts at
these signs and goes on both ways until a character has no tag in the best path whatever
the rest of the text says, so the spans are those of a reading of the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm import chains
from marquee.llm.batches import small_batches
from marquee.llm.labelled import minimise, sigmoid
from marquee.llm.spans import Span, added, excerpts, joined

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Addresses in any script, also written out as "name at host dot org" or "name (at) host.org".
AT, DOT = r"(?:@|\s?[\[(]at[\])]\s?)", r"(?:\.|\s?[\[(]dot[\])]\s?)"
HOST = re.compile(rf"{AT}[\w-]+(?:{DOT}[\w-]+)+|\sat\s[\w-]+(?:\sdot\s[\w-]+)+", re.IGNORECASE)
WRITTEN_OUT = ((" at ", " dot "), (" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "."))
# Every span that is one of the four kinds has one of these.
SIGNS = re.compile(r"[0-9@]|[\[(]at[\])]|\sdot\b", re.IGNORECASE)
ENDINGS = ("com", "org", "net", "de", "fr", "es", "info", "eu")
HINT = r"@[A-Za-z0-9-]+\.|[0-9]+\.[0-9]+\.[0-9]+\.[0-9]|[0-9]{16}|\+[0-9]"

WINDOW, OVERLAP = 64, 32
BLOCK = 1024  # windows at a time
SURE = 0.01  # lead in score that rounding cannot turn
HIDDEN, CHARACTERS = 12, 128  # all characters beyond ASCII share number 127

Model = dict[str, np.ndarray]


def luhn(digits: str) -> bool:
    """Check digit test of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost e-mail addresses, found from each "@" outwards."""
    found: list[Span] = []
    reached, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at), at
        if domain and at >= reached:
            while start > reached and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                found.append(("email", start, domain.end()))
                reached = domain.end()
        at = text.find("@", at + 1)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start."""
    if not re.search("[0-9@]", text):
        return []
    found = emails(text)
    found += [("ip", *m.span()) for m in IP_ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def address(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The whole e-mail address, however it is written, whose middle the network found in a span."""
    for place in re.finditer(r"@|\s?[\[(]at|\sat\s", text[start:end], re.IGNORECASE):
        host = HOST.match(text, start + place.start())
        if host:
            first = host.start()
            while first and (text[first - 1].isalnum() or text[first - 1] in "._%+-"):
                first -= 1
            if first < host.start():
                return first, host.end()
    return None


def plausible(kind: str, text: str) -> bool:
    """Whether a number that the network found can be what it says, however it is written."""
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(len(n) < 4 and int(n) < 256 for n in numbers)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15


def characters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, CHARACTERS - 1).astype(np.int64)


def _pass(p: Model, x: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """One LSTM over windows (n, length); returns its outputs and what the way back needs."""
    n, length = x.shape
    h = c = np.zeros((n, HIDDEN), np.float32)
    out, steps = np.empty((n, length, HIDDEN), np.float32), []
    times = range(length) if way == "on" else range(length - 1, -1, -1)
    for t in times:
        gates = p[f"in_{way}"][x[:, t]] + h @ p[f"again_{way}"]
        i, f, o = np.split(sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, last = c, h
        c = f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        out[:, t] = h
        steps.append((t, i, f, o, g, before, squashed, last))
    return out, steps


def _back(p: Model, x: np.ndarray, way: str, steps: list[tuple[np.ndarray, ...]], d_out: np.ndarray) -> Model:
    d_in, d_again = np.zeros_like(p[f"in_{way}"]), np.zeros_like(p[f"again_{way}"])
    d_h = d_c = np.zeros((len(x), HIDDEN), np.float32)
    for t, i, f, o, g, before, squashed, last in reversed(steps):
        d_h = d_h + d_out[:, t]
        d_c = d_c + d_h * o * (1 - squashed * squashed)
        d_gates = np.concatenate(
            [d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g * g)], 1
        )
        np.add.at(d_in, x[:, t], d_gates)
        d_again += last.T @ d_gates
        d_h, d_c = d_gates @ p[f"again_{way}"].T, d_c * f
    return {f"in_{way}": d_in, f"again_{way}": d_again}


def window_scores(p: Model, x: np.ndarray) -> np.ndarray:
    """Tag scores of every character of windows (n, length)."""
    both = np.concatenate([_pass(p, x, "on")[0], _pass(p, x, "back")[0]], 2)
    return both @ p["out"] + p["bias"]


def other_addresses(samples: list[str]) -> Iterator[Span]:
    """Samples with another e-mail address in place of theirs, and where it stands.

    The fixed patterns mark plain addresses only. These are made of the samples' own
    words, in any script, and most are written out, such as "name at host dot org".
    """
    pick = random.Random(5)
    words = sorted({word for text in samples for word in text.lower().split() if word.isalpha()})
    for text in samples if words else []:
        for _, start, end in emails(text)[:1]:
            for at, dot in [("@", "."), *WRITTEN_OUT[:2], ("@", "."), *WRITTEN_OUT[2:]]:
                name, host = (pick.choice("-._" if at == "@" else " -").join(pick.choices(words, k=pick.randint(1, 3))) for _ in range(2))
                ending = text[start:end].rpartition(".")[2] if pick.random() < 0.5 else pick.choice(ENDINGS)
                address = name.replace(" ", ".") + at + host.replace(" ", dot).replace("_", "-") + dot + ending
                yield text[:start] + address + text[end:], start, start + len(address)


def fit(docs: DataFrame, most: int = 800, epochs: int = 12) -> Model | None:
    """Train on excerpts of at most ``most`` documents, labelled by the fixed patterns; None if they hold no case."""
    windows, tags = [], []
    samples = excerpts(docs, HINT, pattern_spans, most, WINDOW)
    for text, start, end in other_addresses(samples):
        truth = np.zeros(len(text), np.int64)
        truth[start:end] = 1 + KINDS.index("email")
        begin = max(0, min((start + end - WINDOW) // 2, len(text) - WINDOW))
        if len(text) >= WINDOW:
            windows.append(characters(text)[begin : begin + WINDOW])
            tags.append(truth[begin : begin + WINDOW])
    for text in samples:
        codes = characters(text)
        truth = np.zeros(len(codes), np.int64)
        for kind, start, end in reversed(pattern_spans(text)):
            truth[start:end] = 1 + KINDS.index(kind)
        if len(codes) >= WINDOW:
            for start in {0, (len(codes) - WINDOW) // 2, len(codes) - WINDOW}:
                windows.append(codes[start : start + WINDOW])
                tags.append(truth[start : start + WINDOW])
    if not tags or not np.any(tags):
        return None
    x, truth = np.array(windows), np.array(tags)
    normal = np.random.default_rng(11).normal
    kinds = len(KINDS) + 1

    def layer(*shape: int) -> np.ndarray:
        return (normal(size=shape) / np.sqrt(HIDDEN)).astype(np.float32)

    start = {f"in_{way}": layer(CHARACTERS, 4 * HIDDEN) for way in ("on", "back")}
    start |= {f"again_{way}": layer(HIDDEN, 4 * HIDDEN) for way in ("on", "back")}
    start |= {"out": layer(2 * HIDDEN, kinds), "bias": np.zeros(kinds, np.float32), "moves": np.zeros((kinds, kinds), np.float32)}

    def gradients(p: Model, batch: np.ndarray) -> Model:
        rows = x[batch]
        (on, on_steps), (back, back_steps) = _pass(p, rows, "on"), _pass(p, rows, "back")
        both = np.concatenate([on, back], 2)
        d_scores, d_moves = chains.gradients(both @ p["out"] + p["bias"], truth[batch], p["moves"])
        d_both = d_scores @ p["out"].T
        result = _back(p, rows, "on", on_steps, d_both[:, :, :HIDDEN])
        result |= _back(p, rows, "back", back_steps, d_both[:, :, HIDDEN:])
        return result | {
            "out": np.einsum("nth,ntk->hk", both, d_scores),
            "bias": d_scores.sum((0, 1)),
            "moves": d_moves,
        }

    return minimise(start, gradients, len(x), epochs, batch=64, rate=0.02)


def untagged(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Whether the middle character of each sequence (n, length, tags) has no tag in the best path, whatever surrounds it."""

    def lead(part: np.ndarray, steps: np.ndarray) -> np.ndarray:
        # By how much no tag beats each tag at the last character, at least, over all tags of the first.
        best = np.where(np.eye(len(steps), dtype=bool), np.float32(0), np.float32(-np.inf))[None]
        for t in range(1, part.shape[1]):
            best = (best[..., None] + steps).max(2) + part[:, t, None]
        return (best[:, :, :1] - best).min(1)

    middle = scores.shape[1] // 2
    twice = scores[:, middle, :1] - scores[:, middle]
    leads = lead(scores[:, : middle + 1], moves) + lead(scores[:, : middle - 1 : -1], moves.T) - twice
    return (leads[:, 1:] > SURE).all(1)


def model_spans(texts: list[str], p: Model) -> list[list[Span]]:
    """Spans that the network finds in each text, the same as if it read every window."""
    result: list[list[Span]] = [[] for _ in texts]
    signs = [np.array([m.start() for m in SIGNS.finditer(text)], np.int64) for text in texts]
    numbers = [number for number, places in enumerate(signs) if len(places)]
    if not numbers:
        return result
    codes = np.concatenate([characters(texts[number]) for number in numbers])
    bounds = np.cumsum([0, *(len(texts[number]) for number in numbers)])
    # Windows start every OVERLAP characters of a text; the space behind its end is blank.
    counts = np.maximum(-(-(np.diff(bounds) - OVERLAP) // OVERLAP), 1)
    owner = np.repeat(np.arange(len(numbers)), counts)
    before = np.cumsum(counts) - counts
    inner = np.arange(len(owner)) - before[owner]
    first, end = bounds[owner] + inner * OVERLAP, bounds[owner + 1]
    # The first quarter of a window belongs to the one before, the last to the one after, unless there is none.
    quarter = (WINDOW - OVERLAP) // 2
    own_first = np.where(inner == 0, first, first + quarter)
    own_end = np.where(inner == counts[owner] - 1, end, first + quarter + OVERLAP)
    places = np.concatenate([bounds[i] + signs[number] for i, number in enumerate(numbers)])
    holds = np.zeros(len(owner), bool)
    holds[np.searchsorted(own_first, places, side="right") - 1] = True

    scores = np.zeros((len(codes), p["bias"].size), np.float32)
    read, todo = np.zeros(len(owner), bool), np.flatnonzero(holds)
    while len(todo):
        read[todo] = True
        further = []
        for start in range(0, len(todo), BLOCK):
            block = todo[start : start + BLOCK]
            at = first[block, None] + np.arange(WINDOW)
            values = window_scores(p, np.where(at < end[block, None], codes[np.minimum(at, len(codes) - 1)], 32))
            own = (at >= own_first[block, None]) & (at < own_end[block, None])
            scores[at[own]] = values[own]
            whole = first[block] + quarter + OVERLAP <= end[block]
            closed = ~holds[block] & whole & untagged(values[:, quarter : quarter + OVERLAP], p["moves"])
            further.append(block[~closed])
        edge = np.concatenate(further)
        todo = np.union1d(edge[inner[edge] > 0] - 1, edge[inner[edge] < counts[owner[edge]] - 1] + 1)
        todo = todo[~read[todo]]

    # Windows that follow each other in a text are decoded as one sequence.
    chosen = np.flatnonzero(read)
    opens = np.concatenate([[True], (np.diff(chosen) > 1) | (inner[chosen[1:]] == 0)])
    starts, ends = own_first[chosen[opens]], own_end[chosen[np.append(opens[1:], True)]]
    lines = np.concatenate([[0], np.cumsum(ends - starts)])
    kept = np.arange(lines[-1]) + np.repeat(starts - lines[:-1], ends - starts)
    tags = chains.decode(scores[kept], lines, p["moves"])
    edges = np.union1d(np.flatnonzero(np.diff(tags)) + 1, lines)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if tags[a]:
            text = int(np.searchsorted(bounds, kept[a], side="right")) - 1
            start = int(kept[a] - bounds[text])
            number, span = numbers[text], (start, start + b - a)
            kind, whole_text = KINDS[tags[a] - 1], texts[number]
            if not SIGNS.search(whole_text, *span):
                continue
            if kind == "email":
                found = address(whole_text, *span)
                if found and (kind, *found) not in result[number][-1:]:
                    result[number].append((kind, *found))
                continue
            # A part of a longer word or number is none of the other kinds.
            cut = any(0 < place < len(whole_text) and whole_text[place - 1 : place + 1].isalnum() for place in span)
            if not cut and plausible(kind, whole_text[slice(*span)]):
                result[number].append((kind, *span))
    return result


def scan(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every document: doc_id, ``patterns`` and ``found``, spans as kind:start:end.

    ``patterns`` has the spans of the fixed patterns, ``found`` also those that only
    the model sees. Null texts have none. Positions count code points.
    """
    rows = docs.select(docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text_column}`"].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = [text or "" for text in batch["text"].to_pylist()]
            base = [pattern_spans(text) for text in texts]
            more = model_spans(texts, model) if model is not None else [[] for _ in texts]
            every = [sorted(b + added(b, m), key=lambda s: (KINDS.index(s[0]), s[1])) for b, m in zip(base, more, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(joined, base), pa.string()), pa.array(map(joined, every), pa.string())],
                ["doc_id", "patterns", "found"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, patterns string, found string")
