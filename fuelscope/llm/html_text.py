"""Main text of web pages by a recurrent block labeller.

A page is cut into its leaf blocks.  Each block is a vector of its hashed tag
path (element names, classes and ids), its hashed words and its link share.  A
small bidirectional LSTM reads the blocks of a page in both directions and
labels every one as content or not, with the whole page as context.

The labeller is trained on a bounded sample of the pages themselves.  Blocks are
labelled by the element they stand in; on a page that names no article, all running
text outside menus and the like counts as content.  Each sampled page is also shown with
other containers around its content, some under names never seen, and with menus,
notices, forms and comments set between its blocks, so that the labeller learns layouts
the sample lacks.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 150
TRAINING_BLOCKS = 120  # a longer page is learned in pieces of so many blocks
NAME_SLOTS, WORD_SLOTS, HIDDEN = 64, 32, 12
BATCH_BLOCKS = 20_000

# Elements whose text never belongs to a page's text, and those that do not end a block.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|select|button"
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Names that mark page furniture, and the containers that hold an article.
FURNITURE = (
    "nav menu navbar navigation breadcrumb header masthead footer aside sidebar widget related ad ads advert banner promo sponsored "
    "cookie notice consent alert popup modal newsletter subscribe form login search share social comments comment replies discussion "
    "copyright tags pagination"
).split()
CONTENT = "article main content post entry story article-body post-content entry-content main-content text".split()

# Names listed above have a slot of their own; all others share hashed ones.
_KNOWN = {name: slot for slot, name in enumerate(dict.fromkeys(FURNITURE + CONTENT))}
PATH_SLOTS = len(_KNOWN) + NAME_SLOTS
INPUTS = PATH_SLOTS + WORD_SLOTS + 2

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float


def page_blocks(page: str) -> list[Block]:
    """Leaf blocks with text, in page order: decoded, white space as one space."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            path = tuple(name for _, names in stack for name in names)
            if "head" not in path:
                blocks.append(Block(path, joined, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        piece = page[at : token.start()]
        at = token.end()
        text.append(piece)
        if stack and stack[-1][0] == "a":
            linked += len(piece)
        name = (token[3] or "").lower()
        if name == "br":
            text.append(" ")
        if not name:
            continue
        if name not in INLINE:
            close()
        if name in VOID:
            continue
        if token[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in ("p", "li", "td", "tr", "dt", "dd", "option") or name not in INLINE:
            # A new block ends inline elements left open, and an open element of its own kind that cannot nest.
            while stack and (stack[-1][0] in INLINE or stack[-1][0] == name and name in ("p", "li", "td", "tr", "dt", "dd") or stack[-1][0] == "p"):
                stack.pop()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])) if "=" in token[4] else ""
        stack.append((name, (name, *names.lower().split())))
    text.append(page[at:])
    close()
    return blocks


def _name_slot(name: str) -> int:
    return _KNOWN[name] if name in _KNOWN else len(_KNOWN) + zlib.crc32(name.encode()) % NAME_SLOTS


def vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        for name in block.path:
            if name not in INLINE and name not in ("html", "body"):
                for part in {name, *re.split(r"[-_]", name)}:
                    row[_name_slot(part)] = 1
        words = block.text.lower().encode().split()
        slots = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_SLOTS
        row[PATH_SLOTS:-2] = np.bincount(slots, minlength=WORD_SLOTS) / max(1, len(words))
        row[-2:] = min(1.0, len(block.text) / 500), block.linked
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block.  Arrays are (block, page, value)."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {}
        for side in "fb":
            self.weights |= {f"w{side}": scale(INPUTS, 4 * HIDDEN), f"u{side}": scale(HIDDEN, 4 * HIDDEN), f"c{side}": np.zeros(4 * HIDDEN, np.float32)}
        self.weights |= {"v": scale(2 * HIDDEN, 1), "d": np.zeros(1, np.float32)}

    def _read(self, side: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        w, u, c = (self.weights[k + side] for k in "wuc")
        ahead = x @ w + c
        state = memory = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            z = ahead[t] + state @ u
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            new = (f * memory + i * g) * mask[t]
            steps.append((t, i, f, o, g, memory, new, state))
            memory = new
            state = out[t] = o * np.tanh(new) * mask[t]
        return out, steps

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Chance of each block being content."""
        both = np.concatenate([self._read(side, x, mask)[0] for side in "fb"], axis=2)
        return _sigmoid(both @ self.weights["v"] + self.weights["d"])[:, :, 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        read = {side: self._read(side, x, mask) for side in "fb"}
        both = np.concatenate([read[side][0] for side in "fb"], axis=2)
        error = (_sigmoid(both @ self.weights["v"] + self.weights["d"]) - wanted[:, :, None]) * mask / mask.sum()
        out = {"v": np.einsum("tbh,tbo->ho", both, error), "d": error.sum((0, 1))}
        back = error @ self.weights["v"].T
        for n, side in enumerate("fb"):
            u = self.weights["u" + side]
            slopes = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            du, d_state, d_memory = np.zeros_like(u), 0.0, 0.0
            for t, i, f, o, g, memory, new, state in reversed(read[side][1]):
                dh = (back[t, :, n * HIDDEN : (n + 1) * HIDDEN] + d_state) * mask[t]
                bent = np.tanh(new)
                dc = (dh * o * (1 - bent**2) + d_memory) * mask[t]
                dz = np.concatenate([dc * g * i * (1 - i), dc * memory * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                slopes[t] = dz
                du += state.T @ dz
                d_state, d_memory = dz @ u.T, dc * f
            out |= {"w" + side: np.einsum("tbi,tbz->iz", x, slopes), "u" + side: du, "c" + side: slopes.sum((0, 1))}
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    mask = np.zeros((*x.shape[:2], 1), np.float32)
    for n, page in enumerate(pages):
        x[: len(page), n], mask[: len(page), n] = page, 1
    return x, mask


def content_labels(blocks: list[Block]) -> list[bool]:
    """Whether each block stands in an article; without a named one, whether it is running text outside page furniture."""
    furniture = [any(part in FURNITURE for name in b.path for part in (name, *re.split(r"[-_]", name))) for b in blocks]
    named = [bool(set(CONTENT) & set(b.path)) and not set(FURNITURE) & set(b.path) for b in blocks]
    return named if any(named) else [not outside and b.linked < 0.5 for b, outside in zip(blocks, furniture)]


def _container(rng: np.random.Generator) -> tuple[str, ...]:
    """The path of an element that could hold an article: a telling one, a telling name, a name never seen or none."""
    kind = rng.integers(4)
    if kind == 0:
        return (str(rng.choice(["article", "main"])),)
    if kind == 1:
        return ("div", str(rng.choice(CONTENT)))
    names = [f"n{n}" for n in rng.integers(1_000_000, size=rng.integers(1, 4))]
    return (str(rng.choice(["div", "section", "td"])), *(names if kind == 2 else ()))


def examples(pages: list[str], seed: int = 1, versions: int = 6) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training pages: as they are, and with other containers and furniture."""
    rng = np.random.default_rng(seed)
    out = []
    for page in pages:
        blocks = page_blocks(page)
        labels = content_labels(blocks)
        if not any(labels):
            continue
        for version in range(versions):
            shown: list[tuple[Block, bool]] = []
            box = _container(rng)
            for block, label in zip(blocks, labels):
                if version and label:
                    block = block._replace(path=("html", "body", *box, block.path[-1] if block.path else "div"))
                while version and rng.random() < 0.35:
                    kind = str(rng.choice(FURNITURE))
                    outer = box if rng.random() < 0.5 else ()
                    inner = str(rng.choice(["p", "li", "div", "h3", "span"]))
                    words = blocks[rng.integers(len(blocks))].text[: int(rng.integers(10, 400))]
                    shown.append((Block((*outer, "div", kind, inner), words, float(rng.random() < 0.3)), False))
                shown.append((block, label))
            for start in range(0, len(shown), TRAINING_BLOCKS):
                piece = shown[start : start + TRAINING_BLOCKS]
                out.append((vectors([b for b, _ in piece]), np.array([label for _, label in piece], np.float32)))
    return out


def train(pages: list[str], epochs: int = 8, rate: float = 0.02, batch: int = 32) -> BlockLabeller:
    """Fit a labeller by Adam steps over batches of example pages."""
    model, known, rng = BlockLabeller(), examples(pages), np.random.default_rng(2)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(known))
        for start in range(0, len(order), batch):
            chosen = [known[i] for i in order[start : start + batch]]
            x, mask = padded([x for x, _ in chosen])
            wanted = np.zeros(x.shape[:2], np.float32)
            for n, (_, labels) in enumerate(chosen):
                wanted[: len(labels), n] = labels
            step += 1
            for key, slope in model.gradients(x, mask, wanted).items():
                first, second = moments[key]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                model.weights[key] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(model: BlockLabeller, pages: list[str]) -> list[str]:
    """The main text of each page; pages of similar length are labelled together."""
    parsed = [page_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((n for n, blocks in enumerate(parsed) if blocks), key=lambda n: len(parsed[n]))
    start = 0
    while start < len(order):
        end = start + 1
        while end < len(order) and len(parsed[order[end]]) * (end + 1 - start) <= BATCH_BLOCKS:
            end += 1
        chosen = order[start:end]
        found = model.scores(*padded([vectors(parsed[n]) for n in chosen]))
        for column, n in enumerate(chosen):
            out[n] = "\n\n".join(block.text for block, score in zip(parsed[n], found[:, column]) if score > 0.5)
        start = end
    return out


def sampled_pages(df: DataFrame) -> list[str]:
    """The html of ``TRAINING_PAGES`` pages at most: ids are drawn first, so that only their pages leave the tasks."""
    pages = df.where("html is not null").select(F.xxhash64("page_id").alias("drawn"), "html")
    drawn = [row["drawn"] for row in pages.select("drawn").distinct().orderBy("drawn").limit(TRAINING_PAGES).collect()]
    chosen = pages.where(F.col("drawn").isin(drawn)).groupBy("drawn").agg(F.min("html").alias("html"))
    return [row["html"] for row in chosen.orderBy("drawn").collect()]


def extract(df: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_chars`` of every row of ``df`` (page_id, url, html).

    A null or empty page has no text.  Other columns are left out.
    """
    model = train(sampled_pages(df))
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = main_texts(model, [page or "" for page in part["html"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], schema=schema)

    return df.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(spark.read.parquet(f"{base_dir}/pages.parquet"))
