"""Main text of web pages: a recurrent network labels every block in the context of its page.

A page is parsed into its leaf blocks, the pieces of text between block-level
tags.  Each is described by hashed vectors of its tag path (tags, classes and
ids of all elements around it) and of its words.  A bidirectional LSTM reads
the whole sequence and tells main text from menus, notices, adverts and
comments.  The network is small, plain numpy, and trained in a few seconds on
generated pages whose blocks are known.
"""

from __future__ import annotations

import math
import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that belong to the line around them; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr "
             "math semantics annotation annotation-xml mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom "
             "msub msup msubsup munder mover munderover mmultiscripts mprescripts none mtable mtr mtd maction".split())
#: Elements without content, and those whose content is never text to read.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style noscript template svg annotation annotation-xml iframe object canvas audio video select "
             "datalist".split())
#: What a head can hold; anything else ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title head html".split())
#: An opening tag on the left ends an open element on the right that has no end tag of its own.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
#: Elements that such an end does not reach beyond.
SCOPES = set("body ul ol dl table article section div aside nav main form blockquote".split())

PATH, WORDS, PLAIN, HIDDEN_UNITS = 512, 8, 4, 12
WIDTH = PATH + WORDS + PLAIN
#: Blocks whose vectors are held at once.
STRETCH = 8192

#: Names that sites give to the parts around their main text and to those that hold it.
AROUND = """nav menu navbar navigation topbar toolbar header masthead site-header page-header branding footer site-footer
colophon copyright aside sidebar widget related recommended more-stories trending notice cookie cookie-notice consent
gdpr banner alert popup modal subscribe newsletter signup ad ads advert advertisement adsense sponsored sponsor promo
promotion form search searchbox login contact-form comments comment comment-list comment-body respond reply disqus
discussion share social sharing breadcrumb breadcrumbs pagination pager tags author-box legal skip-link""".split()
INSIDE = """content main main-content article article-body post post-body post-content entry entry-content story
story-body text body-text page-content markdown prose blog-post""".split()


def slots(names) -> list[int]:
    """Places of the names in the tag-path vector."""
    return [zlib.crc32(name.encode()) % PATH for name in names]


def marked(places) -> int:
    """A tag-path vector of zeros and ones, held as the bits of one number."""
    return sum(1 << place for place in set(places))


class Blocks(HTMLParser):
    """Collects ``(path, text, linked)`` of every leaf block.

    ``path`` is the tag-path vector of all block-level elements around the
    text, and ``linked`` counts characters inside links.  The vector is kept
    up to date while elements open and close, and the innermost open element
    of every tag is known, so deep nesting costs no more than flat markup.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, list[int]]] = []
        self.depths: dict[str, list[int]] = {}
        self.counts, self.path = [0] * PATH, 0
        self.found: list[tuple[int, str, int]] = []
        self.parts: list[str] = []
        self.linked = 0

    def innermost(self, tags) -> int:
        """Depth of the innermost open element with one of the tags; -1 if none is open."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=-1)

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.found.append((self.path, text, self.linked))
            self.parts, self.linked = [], 0

    def push(self, tag: str, places: list[int]) -> None:
        for open_as in (tag, *(["/block"] if tag not in INLINE else []), *(["/hidden"] if tag in HIDDEN else [])):
            self.depths.setdefault(open_as, []).append(len(self.stack))
        self.stack.append((tag, places))
        for place in places:
            self.counts[place] += 1
            self.path |= 1 << place

    def pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag, places = self.stack.pop()
            for open_as in (tag, "/block", "/hidden"):
                if self.depths.get(open_as) and self.depths[open_as][-1] == len(self.stack):
                    self.depths[open_as].pop()
            for place in places:
                self.counts[place] -= 1
                if not self.counts[place]:
                    self.path ^= 1 << place

    def end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.pop_to(len(self.stack) - 1)

    def handle_starttag(self, tag, attrs):
        if tag == "body" and self.depths.get("head"):
            self.pop_to(self.depths["head"][0])
        elif tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            ended = self.innermost(CLOSES.get(tag, set()) | {"p"})
            if ended > self.innermost(SCOPES):
                self.pop_to(ended)
        if tag in VOID:
            return
        names = [tag] + [x for key, value in attrs if key in ("class", "id", "role") and value
                         for x in re.split(r"[^a-z0-9]+", value.lower()) if x]
        self.push(tag, [] if tag in INLINE else slots(names))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        depth = self.innermost([tag])
        if depth > (self.innermost(["/block"]) if tag in INLINE else -1):
            self.pop_to(depth)

    def handle_data(self, data):
        if self.depths.get("/hidden") and not data.isspace():
            self.end_head()
        if not self.depths.get("/hidden"):
            self.parts.append(data)
            if self.depths.get("a"):
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[tuple[int, str, int]]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.found


def features(blocks) -> np.ndarray:
    """One row of ``WIDTH`` numbers per block."""
    x = np.zeros((len(blocks), WIDTH), "f4")
    paths = np.frombuffer(b"".join(path.to_bytes(PATH // 8, "little") for path, *_ in blocks), "u1").reshape(len(blocks), PATH // 8)
    x[:, :PATH] = np.unpackbits(paths, axis=1, bitorder="little")
    for row, (_, text, linked) in zip(x, blocks):
        words = text.split(" ")
        for word in words:
            row[PATH + zlib.crc32(word.encode()) % WORDS] += 1 / len(words)
        row[-PLAIN:] = math.log1p(len(text)) / 8, linked / len(text), text[-1] in ".!?:;\"", 1
    return x


class Lstm:
    """A bidirectional LSTM over padded batches ``(time, page, feature)`` with one logistic output per block."""

    def __init__(self, seed: int = 0) -> None:
        random, h = np.random.default_rng(seed), HIDDEN_UNITS
        normal = lambda *shape: (random.normal(size=shape) * 0.1).astype("f4")
        self.weights = {"w0": normal(WIDTH, 4 * h), "u0": normal(h, 4 * h), "b0": np.zeros(4 * h, "f4"),
                        "w1": normal(WIDTH, 4 * h), "u1": normal(h, 4 * h), "b1": np.zeros(4 * h, "f4"),
                        "v": normal(2 * h, 1), "skip": normal(WIDTH, 1), "c": np.zeros(1, "f4")}

    def run(self, x, mask, side, keep=False, begin=None):
        """States of one direction, what gradients need, and the last state and cell.

        Padding leaves the state as it is.  ``begin`` carries on from the last
        state and cell of the blocks before.
        """
        h = HIDDEN_UNITS
        inputs = x @ self.weights[f"w{side}"] + self.weights[f"b{side}"]
        state, cell = begin or (np.zeros((x.shape[1], h), "f4"),) * 2
        out, tape = np.zeros((*x.shape[:2], h), "f4"), []
        for t in range(len(x))[:: -1 if side else 1]:
            z = inputs[t] + state @ self.weights[f"u{side}"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * h], -30, 30)))
            i, f, o, g = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:], np.tanh(z[:, 3 * h:])
            m = mask[t][:, None]
            new_cell = m * (f * cell + i * g) + (1 - m) * cell
            squashed = np.tanh(new_cell)
            new_state = m * (o * squashed) + (1 - m) * state
            if keep:
                tape.append((t, state, cell, i, f, o, g, squashed, m))
            state, cell = new_state, new_cell
            out[t] = state
        return out, tape, (state, cell)

    def scores(self, x, mask, keep=False):
        (ahead, tape0, _), (back, tape1, _) = self.run(x, mask, 0, keep), self.run(x, mask, 1, keep)
        both = np.concatenate([ahead, back], axis=2)
        return (both @ self.weights["v"] + x @ self.weights["skip"] + self.weights["c"])[..., 0], both, (tape0, tape1)

    def gradients(self, x, mask, truth):
        """Of the mean logistic loss, by back-propagation through time."""
        h = HIDDEN_UNITS
        score, both, tapes = self.scores(x, mask, True)
        error = ((1 / (1 + np.exp(-score)) - truth) * mask / mask.sum())[..., None]
        product = lambda a, b: a.reshape(-1, a.shape[2]).T @ b.reshape(-1, b.shape[2])
        grads = {"v": product(both, error), "c": error.sum((0, 1)), "skip": product(x, error)}
        for side, tape in enumerate(tapes):
            from_out = error @ self.weights["v"][side * h:(side + 1) * h].T
            d_state = d_cell = np.zeros((x.shape[1], h), "f4")
            d_inputs, d_u = np.zeros((*x.shape[:2], 4 * h), "f4"), 0
            for t, state, cell, i, f, o, g, squashed, m in reversed(tape):
                d_state = d_state + from_out[t]
                active = m * d_state
                d_new = d_cell + active * o * (1 - squashed ** 2)
                d_z = m * np.concatenate([d_new * g * i * (1 - i), d_new * cell * f * (1 - f),
                                          active * squashed * o * (1 - o), d_new * i * (1 - g ** 2)], axis=1)
                d_inputs[t] = d_z
                d_u = d_u + state.T @ d_z
                d_cell = m * d_new * f + (1 - m) * d_cell
                d_state = (1 - m) * d_state + d_z @ self.weights[f"u{side}"].T
            grads |= {f"w{side}": product(x, d_inputs), f"u{side}": d_u, f"b{side}": d_inputs.sum((0, 1))}
        return grads


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), "f4")
    mask = np.zeros(x.shape[:2], "f4")
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


def generated_page(random) -> list[tuple[tuple[int, str, int], int]]:
    """Blocks of an invented page, each with 1 for main text and 0 for anything else.

    Some pages lie in one form as a whole, and some are laid out as a table
    whose cells hold the menus and the text.
    """
    pick = lambda names: names[random.integers(len(names))]
    split = lambda name: name.split("-")

    def text(low, high):
        words = random.choice(list("abcdefghijklmnoprstuvwyzäéñ    "), 5 * random.integers(low, high))
        return " ".join(["a", *"".join(words).split()]).capitalize() + pick([".", ".", ".", "", "!", ":"])

    def block(path, text, linked, label):
        return (marked(slots(path)), text, linked), label

    def cell():
        return ["tr", "td"] if tabled else []

    def unnamed_menu(outer):
        """A cell or an element without a name that holds links."""
        path = [*outer, *cell(), *pick([[], ["ul", "li"], ["p"], ["div"]])]
        for _ in range(random.integers(2, 9)):
            link = text(1, 3)
            yield block(path, link.rstrip(".!:"), len(link.rstrip(".!:")), 0)

    def around(outer):
        if tabled and random.random() < 0.6:
            yield from unnamed_menu(outer)
            return
        outer = [*outer, *cell()]
        name = pick(AROUND)
        tag = name if name in ("nav", "header", "footer", "aside", "form") and random.random() < 0.7 else pick(["div", "section", "div", "ul"])
        path = [*outer, tag, *(split(name) if tag != name or random.random() < 0.3 else [])]
        for _ in range(random.integers(1, 7)):
            words = text(1, 5) if random.random() < 0.6 else text(5, 40)
            leaf = pick([["p"], ["ul", "li"], ["li"], ["div"], [], ["h3"], ["p"]])
            yield block([*path, *leaf], words, len(words) if random.random() < 0.5 else 0, 0)

    form, tabled = random.random() < 0.15, random.random() < 0.12
    frame = ["html", "body"] + ["form"] * form + pick([[], [], ["div"], ["div", "wrapper"], ["div", "container"], ["div", "page"], ["div", "site"]]) + ["table"] * tabled
    before = [x for _ in range(random.integers(0, 5)) for x in around(frame)]
    after = [x for _ in range(random.integers(0, 5)) for x in around(frame)]
    kind = random.random()
    holder = (["article"] if kind < 0.4 else ["main"] if kind < 0.5 else ["main", "article"] if kind < 0.6
              else [pick(["div", "section", "article"]), *split(pick(INSIDE))] if kind < 0.95 else ["div"])
    frame_of_text = frame + cell()
    if tabled and random.random() < 0.7:
        holder = []
    body = []
    for k in range(random.integers(1, 16)):
        leaf = ["header", "h1"] if k == 0 and random.random() < 0.2 else ["h1"] if k == 0 else pick(
            [["p"]] * 12 + [["h2"], ["h3"], ["ul", "li"], ["ol", "li"], ["blockquote", "p"], ["pre"], ["table", "tr", "td"], [],
                            ["div"], ["figure", "figcaption"], ["section", "p"]])
        words = text(1, 12) if leaf[-1:] != ["p"] or random.random() < 0.2 else text(3, 60)
        body.append(block([*frame_of_text, *holder, *leaf], words, int(len(words) * random.random() * 0.4) if random.random() < 0.2 else 0, 1))
        if random.random() < 0.15 and not tabled:
            body += around(frame_of_text + holder)
    return before + body + after


@lru_cache(1)
def trained(pages: int = 1500, rounds: int = 5, batch: int = 32, rate: float = 0.01) -> Lstm:
    """The block labeller, trained with Adam on generated pages; the same in every run."""
    random, model = np.random.default_rng(7), Lstm()
    known = sorted((generated_page(random) for _ in range(pages)), key=len)
    data = [(*padded([features([b for b, _ in p]) for p in part]),
             padded([np.array([[y] for _, y in p], "f4") for p in part])[0][..., 0])
            for part in (known[i:i + batch] for i in range(0, pages, batch))]
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step, k in enumerate((k for _ in range(rounds) for k in random.permutation(len(data))), 1):
        for name, grad in model.gradients(*data[k]).items():
            first[name] = 0.9 * first[name] + 0.1 * grad
            second[name] = 0.99 * second[name] + 0.01 * grad ** 2
            model.weights[name] -= (rate * first[name] / (1 - 0.9 ** step)
                                    / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype("f4")
    return model


def labelled(model: Lstm, pages: list[list]) -> list[np.ndarray]:
    """For every page's blocks, whether each is main text.

    Pages of similar length run together, long ones in stretches that hand on
    the network's state, so memory for the blocks' vectors is bounded.
    """
    labels = [np.zeros(0, bool)] * len(pages)
    order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
    while order:
        longest = len(pages[order[-1]])
        part = order[-max(1, min(256, STRETCH // longest)):]
        del order[-len(part):]
        vectors = lambda start: padded([features(pages[k][start:start + STRETCH]) for k in part])
        whole = vectors(0) if longest <= STRETCH else None
        scores = np.zeros((longest, len(part)), "f4")
        for side in (0, 1):
            last = None
            for start in range(0, longest, STRETCH)[::-1 if side else 1]:
                x, mask = whole or vectors(start)
                states, _, last = model.run(x, mask, side, begin=last)
                mine = model.weights["v"][side * HIDDEN_UNITS:(side + 1) * HIDDEN_UNITS]
                scores[start:start + len(x)] += (states @ mine + (0 if side else x @ model.weights["skip"] + model.weights["c"]))[..., 0]
        for column, k in enumerate(part):
            labels[k] = scores[:len(pages[k]), column] > 0
    return labels


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract every page's main text: ``page_id``, ``url``, ``text`` and ``n_blocks``, the number of blocks in it.

    White space inside a block becomes one space, and the blocks are joined
    by line feeds in page order.  A null or empty html gives an empty text.
    Repeated rows give equal results, other columns are ignored, and an empty
    table gives an empty result.
    """
    model = trained()

    def extracted(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                blocks = [leaf_blocks(h.as_py()) for h in part.column("html")]
                kept = [[b[1] for b, y in zip(page, marks) if y] for page, marks in zip(blocks, labelled(model, blocks))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(["\n".join(k) for k in kept], pa.string()),
                     pa.array([len(k) for k in kept], pa.int32())], ["page_id", "url", "text", "n_blocks"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).mapInArrow(
        extracted, "page_id long, url string, text string, n_blocks int")
