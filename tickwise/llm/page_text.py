"""Main text of web pages, chosen block by block by a bidirectional LSTM.

A page is cut into its leaf blocks of text. Each block is described by the tags
and class names above it, its hashed words and a few counts; an LSTM reads the
blocks of the whole page in both directions and says which belong to the
article. It is trained on a bounded sample: pages whose markup names the
article, and layouts composed from the sample's words around menus, notices,
adverts, comments and the like.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN_ELEMENTS = "script|style|noscript|template|svg|iframe|title|textarea|select"
PARTS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN_ELEMENTS})\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same kind when they begin.
CLOSING = {"p": ("p",), "li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
PATH_DIMS, WORD_DIMS, COUNTS = 96, 16, 4
INPUTS = PATH_DIMS + WORD_DIMS + COUNTS


@dataclass
class Block:
    """A leaf block: its text, the names above it, where it starts in the page and its characters inside links."""

    text: str
    path: tuple[str, ...]
    start: int
    linked: int


def blocks_of(page: str | None) -> list[Block]:
    """Text blocks of a page in order, character references decoded and white space joined."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    found: list[Block] = []
    text: list[str] = []
    start = linked = 0
    path: tuple[str, ...] = ()

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append(Block(joined, path, start, linked))
        text.clear()
        linked = 0

    for part in PARTS.finditer(page or ""):
        tag = part[3]
        if tag is None:
            if part[0][0] != "<" or part[0] == "<":
                if not text:
                    start, path = part.start(), tuple(n for _, names in stack for n in names)
                text.append(part[0])
                if any(t == "a" for t, _ in stack[-3:]):
                    linked += len(part[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br" and text:
                text.append(" ")
        else:
            close()
        if part[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not part[4].endswith("/"):
            for other in CLOSING.get(tag, ()):
                # Only within the nearest list, table or section.
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == other:
                        del stack[i:]
                        break
                    if stack[i][0] in ("ul", "ol", "table", "div", "article", "section", "dl"):
                        break
            names = [w for n in NAMED.findall(part[4]) for w in re.findall(r"[a-z]+", n.lower())] if part[4] else []
            stack.append((tag, (f"<{tag}", *names)))
    close()
    return found


def features(blocks: list[Block]) -> np.ndarray:
    """One row of inputs per block."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    for i, b in enumerate(blocks):
        for depth, name in enumerate(b.path):
            h = zlib.crc32(name.encode())
            x[i, h % PATH_DIMS] += 1 if h >> 16 & 1 else -1
            x[i, (h >> 8) % PATH_DIMS] += 1 if h >> 17 & 1 else -1
        words = b.text.split(" ")
        hashed = np.bincount([zlib.crc32(w.encode("utf-8", "surrogatepass")) % WORD_DIMS for w in words], minlength=WORD_DIMS)
        x[i, PATH_DIMS : PATH_DIMS + WORD_DIMS] = hashed / len(words)
        x[i, -COUNTS:] = np.log1p(len(words)) / 4, b.linked / (len(b.text) + 1), b.text[-1] in ".!?…:\"'»”", i / len(blocks)
    return np.clip(x, -3, 3)


class BlockLabeller:
    """A bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in ("on", "back"):
            self.weights[way] = rng.normal(0, 0.15, (INPUTS + hidden + 1, 4 * hidden)).astype(np.float32)
            self.weights[way][-1, hidden : 2 * hidden] = 1  # remember at first
        self.weights["out"] = rng.normal(0, 0.15, 2 * hidden + 1).astype(np.float32)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states for x of (time, pages, inputs); masked steps keep the state."""
        w, n = self.weights[way], self.hidden
        h = np.zeros((x.shape[1], n), np.float32)
        c = np.zeros_like(h)
        out = np.zeros((*x.shape[:2], n), np.float32)
        driven = x @ w[:INPUTS] + w[-1]
        for t in range(len(x)) if way == "on" else range(len(x) - 1, -1, -1):
            z = driven[t] + h @ w[INPUTS:-1]
            gates = 1 / (1 + np.exp(-z[:, : 3 * n]))
            i, f, o, g = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :], np.tanh(z[:, 3 * n :])
            m = mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, squashed, m))
            c = np.where(m, new, c)
            h = np.where(m, o * squashed, h)
            out[t] = h
        return out

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of each block of each page to be main text."""
        x, mask = _padded(pages)
        both = np.concatenate([self._run("on", x, mask), self._run("back", x, mask)], axis=2)
        p = 1 / (1 + np.exp(-(both @ self.weights["out"][:-1] + self.weights["out"][-1])))
        return [p[: len(page), i] for i, page in enumerate(pages)]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss by back-propagation through time."""
        x, mask = _padded(pages)
        y = np.zeros(mask.shape, np.float32)
        for i, own in enumerate(labels):
            y[: len(own), i] = own
        kept = {"on": [], "back": []}
        states = {way: self._run(way, x, mask, kept[way]) for way in kept}
        both = np.concatenate([states["on"], states["back"]], axis=2)
        out, n = self.weights["out"], self.hidden
        wrong = (1 / (1 + np.exp(-(both @ out[:-1] + out[-1]))) - y) * mask / mask.sum()
        result = {"out": np.append(np.einsum("tb,tbh->h", wrong, both), wrong.sum())}
        for way, part in (("on", out[:n]), ("back", out[n:-1])):
            w = self.weights[way]
            grad = np.zeros_like(w)
            dh = np.zeros((x.shape[1], n), np.float32)
            dc = np.zeros_like(dh)
            for t, h, c, i, f, o, g, squashed, m in reversed(kept[way]):
                dh = dh + wrong[t][:, None] * part
                cell = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), dh * squashed * o * (1 - o), cell * i * (1 - g**2)], axis=1) * m
                grad[:INPUTS] += x[t].T @ dz
                grad[INPUTS:-1] += h.T @ dz
                grad[-1] += dz.sum(axis=0)
                dh = np.where(m, dz @ w[INPUTS:-1].T, dh)
                dc = np.where(m, cell * f, dc)
            result[way] = grad
        return result

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, batch: int = 16, rate: float = 0.01) -> BlockLabeller:
        """Fit with Adam, pages of like length together."""
        rng = np.random.default_rng(11)
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        groups = [order[i : i + batch] for i in range(0, len(order), batch)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            for group in rng.permutation(len(groups)):
                step += 1
                found = self.gradients([pages[i] for i in groups[group]], [labels[i] for i in groups[group]])
                for k, grad in found.items():
                    grad = np.clip(grad, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * grad
                    square[k] = 0.99 * square[k] + 0.01 * grad**2
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def extractor(self, pages_at_once: int = 128) -> Callable[[Column | str], Column]:
        """Column expression giving the main text of whole pages; pages without any give an empty text."""
        labeller = self

        def batches(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pages in column:
                texts: list[str] = [""] * len(pages)
                for at in range(0, len(pages), pages_at_once):
                    cut = [blocks_of(p) for p in pages[at : at + pages_at_once].to_pylist()]
                    order = sorted((i for i, b in enumerate(cut) if b), key=lambda i: len(cut[i]))
                    for j in range(0, len(order), 32):
                        group = order[j : j + 32]
                        for i, chance in zip(group, labeller.chances([features(cut[i]) for i in group])):
                            texts[at + i] = "\n".join(b.text for b, p in zip(cut[i], chance) if p >= 0.5)
                yield pa.array(texts, pa.string())

        return F.arrow_udf(batches, "string")


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), INPUTS), np.float32)
    mask = np.zeros((longest, len(pages)), bool)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
        mask[: len(page), i] = True
    return x, mask


# Names that page authors give to parts around the article, and to the article itself.
AROUND = {
    "menu": "nav navbar menu navigation breadcrumbs topnav", "header": "header masthead logo branding topbar",
    "footer": "footer copyright colophon legal bottom", "side": "sidebar aside widget related recommended popular trending",
    "notice": "cookie notice consent banner alert popup newsletter subscribe paywall", "advert": "ad ads advert advertisement sponsored promo",
    "form": "form search login signup contact", "comments": "comments comment replies discussion responses", "share": "share social tags meta byline",
}
ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form", "comments": "section"}
ARTICLE = "article content post entry story body text main page"


def compose(words: list[str], rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A made-up page from ``words`` and the ranges of its article."""

    def say(low: int, high: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(low, high))).capitalize() + rng.choice([".", ".", ".", "", "!"])

    def around(kind: str) -> str:
        name = rng.choice(AROUND[kind].split())
        named = f' {rng.choice(["class", "id"])}="{rng.choice(["", "site-", "main-", "page-"])}{name}"'
        tag = ELEMENTS.get(kind, "div") if rng.random() < 0.6 else "div"
        if kind in ("menu", "share") or kind in ("side", "footer") and rng.random() < 0.5:
            inside = "<ul>" + "".join(f'<li><a href="/x">{say(1, 4)}</a></li>' for _ in range(rng.randint(1, 9))) + "</ul>"
        elif kind == "form":
            inside = f"<label>{say(1, 3)}</label><input><button>{say(1, 2)}</button>"
        elif kind == "comments":
            inside = "".join(f'<div class="comment"><p>{say(2, 40)}</p></div>' for _ in range(rng.randint(1, 6)))
        else:
            inside = "".join(rng.choice([say(1, 40), f"<p>{say(1, 40)}</p>"]) for _ in range(rng.randint(1, 3)))
        return f"<{tag}{named if tag == 'div' or rng.random() < 0.4 else ''}>{inside}</{tag}>"

    tag = rng.choice(["article", "article", "main", "div", "section"])
    named = f' class="{rng.choice(["", "post-", "entry-", "article-"])}{rng.choice(ARTICLE.split())}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
    page = "<body>" + "".join(around(k) for k in ("notice", "header", "menu", "advert", "side") if rng.random() < 0.5)
    page += f"<{tag}{named}>"
    ranges, start = [], len(page)
    page += f"<h1>{say(1, 12)}</h1>"
    for _ in range(rng.randint(0, 12)):
        kind = rng.random()
        if kind < 0.08:
            ranges.append((start, len(page)))
            page += around(rng.choice(["advert", "share", "side", "notice", "form"]))
            start = len(page)
        elif kind < 0.16:
            page += "<ul>" + "".join(f"<li>{say(1, 15)}</li>" for _ in range(3)) + "</ul>"
        else:
            page += f"<{rng.choice(['p', 'p', 'p', 'p', 'p', 'h2', 'blockquote', 'pre'])}>{say(1, 90)}" + rng.choice(["</p>", "", "<br>"])
    ranges.append((start, len(page)))
    page += f"</{tag}>" + "".join(around(k) for k in ("share", "comments", "advert", "side", "form", "footer") if rng.random() < 0.5)
    return page, ranges


def fit_labeller(pages: DataFrame, sample_pages: int = 200, composed: int = 500, page_chars: int = 20_000) -> BlockLabeller:
    """Train on at most ``sample_pages`` whole pages that mark their article, and on composed ones.

    Pages of up to ``page_chars`` characters are sampled by a hash of their address and html.
    """
    marked = pages.where((F.char_length("html") <= page_chars) & F.col("html").rlike("(?i)<article")).select(F.xxhash64("url", "html").alias("order"), "html")
    # Only hashes are sorted; the pages themselves are fetched once the sample is known.
    chosen = marked.select("order").distinct().orderBy("order").limit(sample_pages)
    sample = [r.html for r in marked.join(F.broadcast(chosen), "order", "left_semi").dropDuplicates(["order"]).orderBy("order").collect()]
    rng = random.Random(5)
    cut = [blocks_of(h) for h in sample]
    outside = {"<nav", "<aside", "<footer", "<form", "comments", "ad"}
    labelled = [(b, [float("<article" in x.path and not outside & set(x.path)) for x in b]) for b in cut if b]
    words = [w for b in cut for x in b for w in x.text.split(" ")][:50_000] or "a few words to fill the pages with".split()
    for _ in range(composed):
        page, ranges = compose(words, rng)
        found = blocks_of(page)
        labelled.append((found, [float(any(a <= b.start < z for a, z in ranges)) for b in found]))
    return BlockLabeller().train([features(b) for b, _ in labelled], [np.array(y, np.float32) for _, y in labelled])
