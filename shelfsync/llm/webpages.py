"""Main text of web pages by composite text density.

Each element's density is its characters outside links per tag outside links.
The element whose children have the largest sum of densities holds the main
text. If that is an article, its siblings of the same kind join it if they are
no sparser than the sparsest element on the path from it up to the body. On
other pages all elements that are no sparser join it, and headings above them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm import words

_TAG = re.compile(r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>?", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
#: Elements whose content is no markup; all but ``pre`` text in them is dropped.
_RAW = {t: re.compile(f"</{t}(?=[\\s/>])", re.I) for t in ("script", "style", "title", "textarea", "noscript", "iframe", "template", "svg")}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCK = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
                   "tr ul".split())
#: What a start tag closes if it is still open, up to the elements after it.
_CLOSES = ({t: (("p",), ("table", "button")) for t in _BLOCK - {"td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"}}
           | {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
              "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")), "tr": (("tr",), ("table",)),
              "option": (("option",), ("select",))})
_NEVER_TEXT = frozenset("head nav footer aside form button select dialog menu object".split())
_SIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related "
                        "replies share sharing sidebar signup social sponsor sponsored subscribe".split())
#: What such names may be combined with; ``social-policy`` is none.
_PLACES = frozenset("area bar block box button buttons container content form header heading icon icons inner item items left line link links list "
                    "main no note outer panel right section slot text title top unit widget wrap wrapper".split())
#: Of these, what readers wrote; it may be longer than the page's own text.
_READERS = frozenset("comment comments disqus replies".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _side_names(names: str) -> set[str]:
    """The words in an element's names that mark it as something beside the text."""
    found = set()
    for name in names.split():
        parts = {p for p in re.split(r"[_\d-]+", name) if p}
        if parts - _PLACES <= _SIDE_NAMES:
            found |= parts & _SIDE_NAMES
    return found


def main_text(page: str) -> str:
    """The main text of a page, one line per block; empty if the page has none."""
    parent, tags, names, own, links = [0], ["html"], [""], [0], [False]
    blocks: list[tuple[int, list[str]]] = []  # each block's element and its pieces of text
    stack, at, new_block = [0], 0, True
    block = [0]  # the innermost block around each element
    opened = Counter()  # open elements by name, so that no tag looks for one that isn't there

    def close(depth: int) -> None:
        opened.subtract(tags[n] for n in stack[depth:])
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal new_block
        if not text:
            return
        if new_block or not blocks:
            blocks.append((block[stack[-1]], []))
            new_block = False
        text = html.unescape(text)
        blocks[-1][1].append(text)
        own[stack[-1]] += len(text.strip())

    while at < len(page):
        m = _TAG.search(page, at)
        add(page[at:m.start() if m else len(page)])
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if tag in _BLOCK:
            new_block = True
        if not tag:
            continue
        if m[1]:
            if opened[tag]:
                close(next(d for d in range(len(stack) - 1, 0, -1) if tags[stack[d]] == tag))
            continue
        if tag == "br":
            add(" ")
        if tag in _VOID or tag in ("html", "body") and stack[-1] == 0 and tag == "html":
            continue
        if tag in _RAW and not m[0].endswith("/>"):
            end = _RAW[tag].search(page, at)
            at = end.start() if end else len(page)
            if end:
                at = _TAG.match(page, at).end()
            continue
        closed, bounds = _CLOSES.get(tag, ((), ()))
        for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in closed) else ():
            if tags[stack[depth]] in closed:
                close(depth)
                break
            if tags[stack[depth]] in bounds:
                break
        found = " ".join(x.strip("\"'") for x in _NAMES.findall(m[3])) if m[3] else ""
        parent.append(stack[-1])
        tags.append(tag)
        block.append(len(tags) - 1 if tag in _BLOCK else block[stack[-1]])
        names.append(found.lower())
        own.append(0)
        links.append(tag == "a" or links[stack[-1]])
        if not m[0].endswith("/>") or tag not in ("path", "g"):
            stack.append(len(tags) - 1)
            opened[tag] += 1

    n = len(tags)
    holds = [t in ("article", "main") for t in tags]
    for i in range(n - 1, 0, -1):
        holds[parent[i]] = holds[parent[i]] or holds[i]
    inside, dropped = [t in ("article", "main") for t in tags], [False] * n
    plain = [0 if links[i] else own[i] for i in range(n)]
    for i in range(n - 1, 0, -1):
        plain[parent[i]] += plain[i]
    for i in range(1, n):
        inside[i] = inside[i] or inside[parent[i]]
        words_ = _side_names(names[i]) if names[i] else ()
        # What holds most of the page's text is a wrapper of the page, whatever its name.
        wraps = 2 * plain[i] > plain[0] and (_READERS.isdisjoint(words_) or plain[i] == plain[0])
        side = words_ and not holds[i] and tags[i] != "body" and not wraps
        dropped[i] = (dropped[parent[i]] or bool(side) or tags[i] in _NEVER_TEXT and not holds[i] and not (wraps and tags[i] == "form")
                      or tags[i] == "header" and not inside[i] and not holds[i])
    chars, count, total = [0] * n, [0] * n, [0.0] * n
    density = [0.0] * n
    for i in range(n - 1, -1, -1):
        if dropped[i]:
            continue
        chars[i] += 0 if links[i] else own[i]
        density[i] = chars[i] / max(count[i], 1)
        if i:
            up = parent[i]
            chars[up] += chars[i]
            count[up] += count[i] + (not links[i])
            total[up] += density[i]
    if not chars[0]:
        return ""
    best = max(range(n), key=lambda i: (total[i], -i)) if any(total) else 0
    if inside[best]:
        while tags[best] not in ("article", "main"):
            best = parent[best]
    least, up, path = density[best], best, set()
    while up and tags[up] != "body":
        up = parent[up]
        least = min(least, density[up])
        path.add(up)
    chosen = [False] * n
    if not inside[best]:
        titles = _titles_above(parent, tags, own, path, [not dropped[i] and (i == best or i in path or density[i] >= least) for i in range(n)])
        for i in range(n):
            chosen[i] = not dropped[i] and (i == best or i not in path and density[i] >= least or i in titles
                                            or i > 0 and parent[i] not in path and chosen[parent[i]])
        for i in range(n - 1, 0, -1):  # text is kept by block
            if chosen[i] and tags[i] not in _BLOCK:
                chosen[parent[i]] = True
        for i in path:
            chosen[i] = not dropped[i]
    for i in range(n) if inside[best] else ():
        alike = i and parent[i] == parent[best] and (tags[i], names[i]) == (tags[best], names[best]) and density[i] >= least
        chosen[i] = not dropped[i] and (i == best or bool(alike) or i > 0 and chosen[parent[i]])
    lines = (" ".join("".join(parts).split()) for node, parts in blocks if chosen[node])
    return "\n".join(line for line in lines if line)


def _titles_above(parent: list[int], tags: list[str], own: list[int], path: set[int], kept: list[bool]) -> set[int]:
    """Elements on the way to the main text that hold headings only and stand before something kept."""
    n = len(tags)
    heading = [t in _HEADINGS for t in tags]
    for i in range(1, n):
        heading[i] = heading[i] or heading[parent[i]]
    text, titles = list(own), [own[i] if heading[i] else 0 for i in range(n)]
    for i in range(n - 1, 0, -1):
        text[parent[i]] += text[i]
        titles[parent[i]] += titles[i]
    found, above = set(), set()
    for i in range(n - 1, 0, -1):
        if parent[i] in path:
            if kept[i]:
                above.add(parent[i])
            elif parent[i] in above and text[i] == titles[i] > 0:
                found.add(i)
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, from its whole HTML.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns one row per input row: ``page_id``, ``url``, ``text`` and
    ``n_chars``. A null or empty page, or one without text outside menus,
    adverts and the like, gives an empty text. Markup may be broken.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "html"):
            texts = [main_text(p or "") for p in batch["html"].to_pylist()]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
