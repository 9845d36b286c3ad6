"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of leaf blocks.  A bidirectional LSTM reads one
vector per block (its tag path, hashed words, length and links) and decides
for each block, with the whole page as context, whether it is article text.

The labeller learns from pages whose authors marked up their article.  During
training that markup is often hidden, so that it also relies on the rest, and
blocks of other kinds (comments, forms, side bars) are put between the others,
so that it knows them where the sampled pages have none.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.llm import kernels as k

#: Elements that do not interrupt a sentence.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without content, which are never closed.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, up to their own end tag, and no text of the page.
RAW = "script|style|noscript|iframe|textarea|title"
#: Elements with markup inside that is no text of the page.
HIDDEN = frozenset("template svg object select button".split())
#: Markup that names an article, and markup or class names that rule it out.
ARTICLE = frozenset("article main".split())
OTHER = frozenset(
    "nav header footer aside form menu dialog ad ads advert advertisement banner sidebar comment comments cookie "
    "consent notice newsletter related share social breadcrumb pagination replies responses discussion disqus promo "
    "sponsored subscribe".split()
)

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)(?:>|\Z)|<[!?][^>]*>""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

PATH, WORDS, HIDDEN_SIZE = 32, 16, 12
_WORD_VECTORS = np.random.default_rng(3).normal(0, 1, (4096, WORDS)).astype(np.float32)


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Blocks of a page in order: tag path (tags and class names), text, and share of linked text."""
    out: list[tuple[tuple[str, ...], str, float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            path = tuple(name for tag, names in stack if tag not in INLINE for name in (tag, *names))
            out.append((path, text, min(1.0, linked / len(text))))
        held.clear()
        linked = 0

    def close(tags: tuple[str, ...]) -> None:
        for i in reversed(range(len(stack))):
            if stack[i][0] in tags:
                del stack[i:]
                return

    at, links = 0, 0
    hidden: int | None = None  # elements around the outermost hidden one
    for found in _TOKEN.finditer(page):
        if found.start() > at and hidden is None:
            held.append(page[at : found.start()])
            linked += (found.start() - at) * (links > 0)
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if hidden is not None and found["end"] and tag not in [t for t, _ in stack[hidden:]] and tag in [t for t, _ in stack]:
            # The end of an element around the hidden one, which was never closed itself.
            del stack[hidden:]
            hidden = None
        if hidden is not None or tag in HIDDEN:  # hidden elements don't break the text around them
            if found["end"]:
                close((tag,))
                hidden = None if hidden is None or len(stack) <= hidden else hidden
            elif tag not in VOID:
                hidden = len(stack) if hidden is None else hidden
                stack.append((tag, ()))
            continue
        if tag == "a":
            links = 0 if found["end"] else 1
        if tag == "br":
            held.append(" ")
        if tag not in INLINE and tag != "br":
            flush()
        if found["end"]:
            close((tag,))
        elif tag not in VOID:
            if tag not in INLINE and stack and any(t == "p" for t, _ in stack[-4:]):
                close(("p",))
            if tag == "li" and stack and stack[-1][0] == "li":
                stack.pop()
            rest = found["rest"]
            names = " ".join(filter(None, (g for m in _NAMES.findall(rest) for g in m))) if "=" in rest else ""
            stack.append((tag, tuple(re.findall(r"[a-z]+", names.lower()))))
    if hidden is None:
        held.append(page[at:])
    flush()
    return out


def marked_article(path: tuple[str, ...]) -> bool:
    """Whether the markup itself calls a block article text."""
    return not ARTICLE.isdisjoint(path) and OTHER.isdisjoint(path)


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH, np.float32)
    for name in path:
        seed = int(k.ranges(k.prefix(k.codes(np.frombuffer(name.encode(), np.uint8))), np.array([0]), np.array([len(name.encode())]))[0])
        out += np.random.default_rng(seed).choice((-0.5, 0.5), PATH).astype(np.float32)
    return out


def block_vectors(blocks: list[tuple[tuple[str, ...], str, float]], paths: dict) -> np.ndarray:
    """One input vector per block; ``paths`` remembers the vectors of tag paths."""
    raw = [text.encode() for _, text, _ in blocks]
    at = np.r_[0, np.cumsum([len(r) for r in raw])].astype(np.int64)
    word, _, _, block = k.words(np.frombuffer(b"".join(raw), np.uint8), at, fold=True)
    n = np.bincount(block, minlength=len(blocks))
    sums = np.zeros((len(blocks), WORDS), np.float32)
    if len(word):
        have = np.flatnonzero(n)
        sums[have] = np.add.reduceat(_WORD_VECTORS[word & np.uint64(4095)], (np.cumsum(n) - n)[have])
    shape = np.stack([np.log1p(n) / 3, [b[2] for b in blocks], np.ones(len(blocks))], axis=1)
    for path in {b[0] for b in blocks} - paths.keys():
        paths[path] = _path_vector(path)
    return np.concatenate([[paths[b[0]] for b in blocks], sums / np.maximum(n, 1)[:, None], shape], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _layer(x: np.ndarray, sizes: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM over a padded batch ``x[page, step]``; pages are sorted by falling size."""
    state = np.zeros((len(x), HIDDEN_SIZE), np.float32)
    cell, out, trace = state.copy(), np.zeros((*x.shape[:2], HIDDEN_SIZE), np.float32), []
    for t in range(x.shape[1]):
        n = int((sizes > t).sum())
        inputs = np.concatenate([x[:n, t], state[:n]], axis=1)
        i, f, o, g = np.split(inputs @ w, 4, axis=1)
        i, f, o, g = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g)
        old = cell[:n].copy()
        cell[:n] = f * old + i * g
        wide = np.tanh(cell[:n])
        state[:n] = out[:n, t] = o * wide
        trace.append((inputs, i, f, o, g, old, wide))
    return out, trace


def _layer_gradient(gradient: np.ndarray, trace: list, w: np.ndarray) -> np.ndarray:
    """Back-propagation through time: the gradient of the layer's weights."""
    total = np.zeros_like(w)
    d_state = np.zeros((len(gradient), HIDDEN_SIZE), np.float32)
    d_cell = d_state.copy()
    for t in reversed(range(len(trace))):
        inputs, i, f, o, g, old, wide = trace[t]
        n = len(inputs)
        d_out = gradient[:n, t] + d_state[:n]
        dc = d_cell[:n] + d_out * o * (1 - wide * wide)
        gates = np.concatenate(
            [dc * g * i * (1 - i), dc * old * f * (1 - f), d_out * wide * o * (1 - o), dc * i * (1 - g * g)], axis=1
        )
        total += inputs.T @ gates
        d_state[:n] = (gates @ w.T)[:, -HIDDEN_SIZE:]
        d_cell[:n] = dc * f
    return total


def _turn(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Reverse the steps of every page, within its size."""
    step = np.arange(x.shape[1])
    index = np.where(step < sizes[:, None], sizes[:, None] - 1 - step, step)
    return np.take_along_axis(x, index[:, :, None], axis=1)


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    out = np.zeros((len(pages), sizes.max(), pages[0].shape[1]), np.float32)
    for row, page in zip(out, pages, strict=True):
        row[: len(page)] = page
    return out, sizes


def label_blocks(pages: list[np.ndarray], weights: list[np.ndarray]) -> list[np.ndarray]:
    """Probability that each block is article text, for pages of block vectors."""
    out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
    order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: -len(pages[i]))
    for group in (order[i : i + 64] for i in range(0, len(order), 64)):
        x, sizes = _pad([pages[i] for i in group])
        ahead, _ = _layer(x, sizes, weights[0])
        back, _ = _layer(_turn(x, sizes), sizes, weights[1])
        score = _sigmoid(np.concatenate([ahead, _turn(back, sizes)], axis=2) @ weights[2][:-1] + weights[2][-1])
        for i, s, n in zip(group, score, sizes, strict=True):
            out[i] = s[:n]
    return out


def train_labeller(pages: list[str], steps: int = 150, longest: int = 80) -> list[np.ndarray] | None:
    """Weights of both directions and the output, or None without a page that marks its article.

    Learns from stretches of at most ``longest`` blocks.  A third of the time a
    page's article markup is hidden from the labeller.
    """
    rng = np.random.default_rng(5)
    inputs, targets, paths, kinds = [], [], {}, sorted(OTHER)
    for page in pages:
        blocks = leaf_blocks(page)
        wanted = np.array([marked_article(b[0]) for b in blocks], np.float32)
        if not wanted.any():
            continue
        for _ in range(rng.integers(0, 4)):
            path, text, links = blocks[rng.integers(len(blocks))]
            place = int(rng.integers(len(blocks) + 1))
            names = tuple(rng.choice(kinds, rng.integers(1, 3)).tolist())
            cut = int(rng.integers(1, len(path) + 1)) if path else 0
            blocks.insert(place, (path[:cut] + names + path[cut:], text, links))
            wanted = np.insert(wanted, place, 0)
        if rng.random() < 1 / 3:
            blocks = [(tuple(n for n in path if n not in ARTICLE), *rest) for path, *rest in blocks]
        for part in (slice(0, longest), slice(-longest, None))[: 1 + (len(blocks) > longest)]:
            inputs.append(block_vectors(blocks[part], paths))
            targets.append(wanted[part, None])
    if not inputs:
        return None
    order = sorted(range(len(inputs)), key=lambda i: -len(inputs[i]))
    x, sizes = _pad([inputs[i] for i in order])
    y, _ = _pad([targets[i] for i in order])
    real = np.arange(x.shape[1]) < sizes[:, None]
    width = x.shape[2] + HIDDEN_SIZE
    weights = [rng.normal(0, 0.15, (width, 4 * HIDDEN_SIZE)).astype(np.float32) for _ in range(2)]
    weights.append(np.r_[rng.normal(0, 0.3, 2 * HIDDEN_SIZE), 0].astype(np.float32))
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    turned = _turn(x, sizes)
    for step in range(1, steps + 1):
        ahead, trace_a = _layer(x, sizes, weights[0])
        back, trace_b = _layer(turned, sizes, weights[1])
        both = np.concatenate([ahead, _turn(back, sizes)], axis=2)
        error = np.where(real, _sigmoid(both @ weights[2][:-1] + weights[2][-1]) - y[:, :, 0], 0) / real.sum()
        down = error[:, :, None] * weights[2][:-1]
        gradients = [
            _layer_gradient(down[:, :, :HIDDEN_SIZE], trace_a, weights[0]),
            _layer_gradient(_turn(down[:, :, HIDDEN_SIZE:], sizes), trace_b, weights[1]),
            np.r_[np.einsum("pt,pth->h", error, both), error.sum()],
        ]
        for i, g in enumerate(gradients):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            spread[i] = 0.99 * spread[i] + 0.01 * g * g
            move = 0.02 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
            weights[i] = (weights[i] - move).astype(np.float32)
    return weights


def example_pages(n: int = 200) -> list[str]:
    """Made-up pages of common layouts, for corpora whose pages don't mark their articles."""
    rng = np.random.default_rng(11)
    words = "time people water story city music house light river paper garden winter market letter morning road".split()
    say = lambda low, high: " ".join(rng.choice(words, rng.integers(low, high))).capitalize()
    links = lambda: "".join(f"<li><a href=/{i}>{say(1, 3)}</a></li>" for i in range(rng.integers(3, 8)))
    around = sorted(OTHER - {"nav", "header", "footer", "aside", "form", "menu", "dialog"})
    pages = []
    for _ in range(n):
        other = lambda: f"<div class={rng.choice(around)}><p>{say(2, 12)}</p><ul>{links()}</ul></div>"
        body = "".join(f"<p>{say(15, 60)}.</p>" + (f"<h2>{say(2, 6)}</h2>" if rng.random() < 0.2 else "") for _ in range(rng.integers(2, 9)))
        tag = rng.choice(("article", "main"))
        pages.append(
            f"<body><header><h1>{say(1, 3)}</h1></header><nav><ul>{links()}</ul></nav>{other() * int(rng.integers(0, 2))}"
            f"<div class=content><{tag}><h1>{say(3, 8)}</h1>{body}</{tag}></div>{other()}<aside>{other()}</aside>"
            f"<footer><p>{say(3, 9)}</p></footer></body>"
        )
    return pages


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", sample: int = 300
) -> DataFrame:
    """``id_col``, ``url_col`` and the main ``text`` of every page, from its whole HTML.

    The labeller is fitted on ``sample`` pages, those whose addresses have the
    least hashes.  Character references are decoded, white space inside a
    block becomes one space, and blocks are joined by one space.

    A null or empty page gives an empty text.  If no sampled page marks its
    article, the labeller learns from made-up pages instead.  Repeated rows are
    extracted each by itself; an empty table gives an empty result.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    drawn = rows.where(F.col("html").isNotNull()).select(F.xxhash64("url", "id").alias("draw"), "html")
    # Every task sends up to ``sample`` rows to the driver, so few more than needed may reach the sort.
    share = 4 * sample / max(pages.count(), 1)
    if share < 1:
        drawn = drawn.where(F.col("draw") < int((share - 0.5) * 2**64))
    chosen = [r["html"] for r in drawn.orderBy("draw", F.xxhash64("html")).limit(sample).collect()]
    weights = train_labeller(chosen) or train_labeller(example_pages())
    shared = pages.sparkSession.sparkContext.broadcast(weights)
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "url"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths: dict[tuple[str, ...], np.ndarray] = {}
        for part, _, _ in k.blocks(batches, "html", 4 << 20):
            blocks = [leaf_blocks(page or "") for page in part.column("html").to_pylist()]
            flat = [b for page in blocks for b in page]
            sizes = np.cumsum([len(page) for page in blocks])[:-1]
            good = label_blocks(np.split(block_vectors(flat, paths), sizes), shared.value) if flat else [[]] * len(blocks)
            if len(paths) > 50_000:
                paths.clear()
            texts = [" ".join(b[1] for b, p in zip(page, ps, strict=True) if p >= 0.5) for page, ps in zip(blocks, good, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    return rows.mapInArrow(extract, f"{kinds}, text string").withColumnsRenamed({"id": id_col, "url": url_col})
