"""Main text of web pages by tag-path ratios.

Text blocks that the same root-to-leaf tag path leads to look alike: the paragraphs
of an article share one path, and so do the entries of a menu.  For each path the
text length and the punctuation per block are averaged, both are smoothed along
the page and fused, and blocks of paths above the page's threshold are content.
The content's common container then brings in its short blocks, such as headings.

Elements that never hold article text by their tag are left out beforehand.  Forms
and labels such as "sidebar" may also wrap the article itself: they are left out only
where they hold the smaller part of the page's text.  Readers' comments and adverts
are left out however long they are, unless the page has nothing else.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is no text of the page.
SILENT = frozenset("script style noscript template iframe object svg math canvas audio video head title textarea select datalist".split())
#: Elements around the article: menus, notices, controls.
AROUND = frozenset("nav footer aside button dialog menu".split())
#: Words in class, id or role that mark such elements.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted promotion related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that never wrap an article, however much text they hold.
FOREIGN = frozenset("ad ads advert adverts advertisement advertising comment comments disqus replies sponsored".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that sit inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label map mark nobr q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: What an opening tag closes, if it is open in the same container.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Comments, declarations and tags, closed or not. Quotes only count after an equals sign.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?:^|\s)(hidden)(?=[\s=/]|$)""", re.I)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
#: Names such as has-sidebar describe the page around an element.
LAYOUT = re.compile(r"\b(?:has|with|without|no)[-_]+[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？¿¡]")


def _labels(attributes: str) -> frozenset[str]:
    """The words in class, id and role that name something around the article, and "hidden"."""
    found: set[str] = set()
    for match in ATTRIBUTE.finditer(attributes):
        found |= {"hidden"} if match[3] else LABELS & set(re.split(r"[^a-z]+", LAYOUT.sub("", (match[2] or "").lower())))
    return frozenset(found)


def _without_surroundings(blocks: list[tuple[tuple[str, ...], str, frozenset[str]]]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks without those below marks, unless a mark's elements together hold most of the text.

    Sentences weigh more than menu entries.
    """
    blocks = [block for block in blocks if not block[2] & FOREIGN] or blocks
    held: dict[str, int] = defaultdict(int)
    total = 0
    for _, text, marks in blocks:
        weight = len(text) * (1 + len(PUNCTUATION.findall(text)))
        total += weight
        for mark in marks:
            held[mark] += weight
    around = {mark for mark, weight in held.items() if 2 * weight <= total}
    return [(path, text) for path, text, marks in blocks if not marks & around]


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's blocks of text in order, each with its tag path; boilerplate elements are left out."""
    blocks: list[tuple[tuple[str, ...], str, frozenset[str]]] = []
    parts: list[str] = []
    path: list[tuple[str, bool, frozenset[str]]] = []  # open block elements, whether they are left out, and marks on the way
    at = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(tag for tag, _, _ in path), text, path[-1][2] if path else frozenset()))
        parts.clear()

    def close(upto: int) -> None:
        flush()
        del path[upto:]

    while (match := TOKEN.search(page, at)) is not None:
        hidden = bool(path) and path[-1][1]
        if not hidden:
            parts.append(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if tag not in INLINE:
                open_at = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == tag), None)
                if open_at is not None:
                    close(open_at)
                elif tag in ("p", "br"):
                    flush()
            continue
        if tag in RAW_END:
            end = RAW_END[tag].search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in INLINE:
            if tag not in VOID and _labels(match[3]) & (FOREIGN | {"hidden"}):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else at
            continue
        if tag in VOID:
            flush()
            continue
        if path and path[-1][0] == "p":
            close(len(path) - 1)
        if tag in CLOSES:
            ends, stops = CLOSES[tag]
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] in stops:
                    break
                if path[k][0] in ends:
                    close(k)
                    break
        flush()
        inside = {name for name, _, _ in path}
        labels = frozenset() if tag in ("html", "body", "article", "main") else _labels(match[3])
        left_out = hidden or tag in SILENT or tag in AROUND or "hidden" in labels
        left_out = left_out or tag == "header" and not inside & {"article", "main"}
        marks = labels | {"form"} if tag == "form" else labels
        path.append((tag, left_out, path[-1][2] | marks if path else marks))
    if not (path and path[-1][1]):
        parts.append(page[at:])
    flush()
    return _without_surroundings(blocks)


def _smooth(values: np.ndarray) -> np.ndarray:
    """Gaussian weights over the neighbouring blocks."""
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2)
    padded = np.pad(values, 2, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def main_text(page: str | None) -> str:
    """The article's text, blocks joined by one space; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    by_path: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
    for path, text in blocks:
        by_path[path].append((len(text), len(PUNCTUATION.findall(text))))
    ratio = {path: np.mean(sizes, axis=0) for path, sizes in by_path.items()}
    length, marks = np.array([ratio[path] for path, _ in blocks]).T
    fused = _smooth(length) * (1 + _smooth(marks))
    content = {path for (path, _), x in zip(blocks, fused, strict=True) if x >= min(fused.std(), fused.max())}
    weight = {path: sum(n for n, _ in by_path[path]) for path in content}
    heaviest = max(weight, key=lambda p: (weight[p], p))
    container = next((heaviest[: k + 1] for k, tag in enumerate(heaviest) if tag in ("article", "main")), heaviest[:-1])
    return " ".join(text for path, text in blocks if path in content or path[: len(container)] == container)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch["__html"].to_pylist()]
        rest = {c: batch[c] for c in batch.schema.names if c != "__html"}
        yield pa.RecordBatch.from_pydict(rest | {"text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the article of the whole page.

    A null or empty page, and one without article text, gives an empty text.  An
    existing ``text`` column is replaced; all other columns stay.
    """
    rest = pages.drop("html", "text")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + ["text string"]
    return pages.select(*rest.columns, pages["html"].alias("__html")).mapInArrow(_extracted, ", ".join(schema))
