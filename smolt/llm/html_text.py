"""Visible text of web pages, laid out as a reader sees it.

A page's tags are read into a stack of open elements that closes elements whose end tags may be left out. Elements that a
browser does not show are skipped with all they hold. Text is written to a flow that keeps apart blocks, marks and
indents list items, and keeps preformatted lines. Table cells are laid out in aligned columns.
"""

from __future__ import annotations

import html
import re
import unicodedata
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smolt.llm.words import per_text

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup; it ends at their end tag alone.
RAW = frozenset("script style title textarea noframes iframe xmp".split())
HIDDEN = frozenset(
    "head script style title template noscript noframes iframe object svg datalist audio video canvas "
    "annotation annotation-xml mphantom".split()
)
#: Empty lines around a block, plus one.
BLOCKS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split(), 2) | dict.fromkeys(
    "html body div article section nav header footer main aside address form li dt dd caption details summary figcaption "
    "tr thead tbody tfoot td th option legend menu center search textarea".split(), 1
)
#: A start tag closes the named open elements, up to the nearest element of the second set.
_CELLS, _ROWS, _LISTS = {"td", "th"}, {"tr"}, {"ul", "ol", "menu"}
_GROUPS = {"thead", "tbody", "tfoot"}
CLOSES = {
    "li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (_CELLS, {"table", "tr"}), "th": (_CELLS, {"table", "tr"}), "tr": (_CELLS | _ROWS, {"table"}),
    **dict.fromkeys(_GROUPS, (_CELLS | _ROWS | _GROUPS | {"caption"}, {"table"})),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, {"html"}),
}
#: Start tags that end an open paragraph.
ENDS_P = frozenset(BLOCKS) - {"html", "body", "td", "th", "tr", "thead", "tbody", "tfoot", "caption", "option", "legend", "textarea"}
#: An end tag looks no further out than these.
WALLS = frozenset({"table", "td", "th", "html", "template"})
HEAD_ONLY = frozenset("html head meta link base title style script template noscript".split())

_TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?P<shut>>|\Z)"
    r"|[^<]+|<", re.S,
)
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>]*+)))?")
_MAY_HIDE = re.compile("hidden|style", re.I)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_START = re.compile(r"\s*(-?\d{1,9})")
_LINE_END = re.compile(r"(?:\r?\n)?")
_RAW_ENDS = {tag: re.compile(f"</{tag}", re.I) for tag in RAW}
_SPACES = re.compile(r"[ \t\n\f\r]+")


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def attributes(rest: str) -> dict[str, str]:
    """The attributes in a start tag after its name; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def hides(rest: str) -> bool:
    """Whether an element's own attributes keep it from being shown."""
    if not _MAY_HIDE.search(rest):
        return False
    own = attributes(rest)
    style: dict[str, tuple[bool, str]] = {}
    for part in _COMMENT.sub("", own.get("style", "")).lower().split(";"):
        name, _, value = part.partition(":")
        value, important, _ = value.partition("!")
        name = name.strip()
        if value.strip() and (important or not style.get(name, (False,))[0]):
            style[name] = bool(important), value.strip()
    display, visibility = (style.get(name, (False, ""))[1] for name in ("display", "visibility"))
    # A display of its own outdoes the attribute.
    return display == "none" or visibility in ("hidden", "collapse") or ("hidden" in own and not display)


@dataclass
class Flow:
    """Text in the making: lines with indents, and the line ends still due before the next text."""

    parts: list[str] = field(default_factory=list)
    due: int = 0
    space: bool = False
    indent: int = 0
    mark: str = ""

    def block(self, ends: int) -> None:
        self.due, self.space = max(self.due, ends), False

    def _open_line(self) -> None:
        if self.due or not self.parts:
            self.parts.append("\n" * self.due * bool(self.parts) + " " * (self.indent - len(self.mark)) + self.mark)
            self.due, self.space, self.mark = 0, False, ""

    def text(self, text: str) -> None:
        words = _SPACES.sub(" ", text)
        if words.startswith(" "):
            words, self.space = words[1:], True
        if words:
            at_start = self.due or not self.parts
            self._open_line()
            if self.space and not at_start:
                self.parts.append(" ")
            self.space = words.endswith(" ")
            self.parts.append(words.rstrip(" "))

    def lines(self, lines: list[str]) -> None:
        """Lines to keep as they are."""
        for line in lines:
            self._open_line()
            self.parts.append(line)
            self.due = 1

    def line_end(self) -> None:
        self._open_line()
        self.due, self.space = self.due + 1, False

    def done(self) -> str:
        return "\n".join(line.rstrip() for line in "".join(self.parts).strip("\n").split("\n"))


@dataclass
class Element:
    tag: str
    shown: bool
    flow: Flow
    number: int | None = None  # of the next item of a numbered list
    rows: list[list[str]] | None = None  # of a table
    indent: int = 0  # of the flow before the element


#: Columns of text that a table's column is padded to at most. Longer cells are whole, and shift what follows them.
WIDEST = 80


def aligned(rows: list[list[str]]) -> list[str]:
    """A table's cells as lines, columns padded to the same width; a cell may have several lines."""
    cells = [[cell.split("\n") for cell in row] for row in rows if row]
    wide: list[int] = []
    for row in cells:
        for i, cell in enumerate(row):
            if i == len(wide):
                wide.append(0)
            wide[i] = max([wide[i], *(n for n in map(width, cell) if n <= WIDEST)])
    lines = []
    for row in cells:
        for k in range(max(map(len, row))):
            texts = [cell[k] if k < len(cell) else "" for cell in row]
            lines.append("  ".join(text + " " * (wide[i] - width(text)) for i, text in enumerate(texts)).rstrip())
    return lines


class Page:
    """Reads one page's tags and text into its visible text."""

    def __init__(self) -> None:
        self.flow = Flow()
        self.open = [Element("", True, self.flow)]
        self.counts: dict[str, int] = {}

    def close(self) -> None:
        done = self.open.pop()
        self.counts[done.tag] -= 1
        if not done.shown:
            return
        if done.tag in ("td", "th", "caption"):
            text = done.flow.done()
            table = next((x for x in reversed(self.open) if x.rows is not None), None)
            if done.tag == "caption" or table is None:
                self.open[-1].flow.lines(text.split("\n") if text else [])
            else:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(text)
        elif done.rows is not None:
            done.flow.lines(aligned(done.rows))
        if done.tag in ("li", "dd", "blockquote"):
            done.flow.indent = done.indent
            done.flow.mark = ""
        if done.tag in BLOCKS and done.tag not in ("td", "th"):
            inner = done.tag in _LISTS and any(self.counts.get(x, 0) for x in _LISTS)
            done.flow.block(1 if inner else BLOCKS[done.tag])

    def close_to(self, tags: set[str] | frozenset[str], walls: set[str] | frozenset[str]) -> None:
        """Close the outermost open element of `tags` inside the nearest of `walls`, with all it holds."""
        if not any(self.counts.get(tag, 0) for tag in tags):
            return
        found = 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                found = i
            elif self.open[i].tag in walls:
                break
        while found and len(self.open) > found:
            self.close()

    def start(self, tag: str, rest: str) -> None:
        if self.counts.get("head") and tag not in HEAD_ONLY:
            self.close_to({"head"}, frozenset())
        if tag in CLOSES:
            self.close_to(*CLOSES[tag])
        if tag in ENDS_P and self.counts.get("p"):
            self.close_to({"p"}, WALLS)
        top = self.open[-1]
        shown = top.shown and tag not in HIDDEN and not (rest and hides(rest))
        flow = top.flow
        if tag in VOID:
            if shown and tag == "br":
                flow.line_end()
            elif shown and tag == "hr":
                flow.block(2)
            return
        new = Element(tag, shown, flow, indent=flow.indent)
        self.open.append(new)
        self.counts[tag] = self.counts.get(tag, 0) + 1
        if not shown:
            return
        if tag in ("td", "th", "caption"):
            new.flow = Flow()
        elif tag in BLOCKS:
            inner = tag in _LISTS and self.counts.get("li", 0)
            flow.block(1 if inner else BLOCKS[tag])
        if tag == "table":
            new.rows = []
        elif tag == "tr":
            table = next((x for x in reversed(self.open) if x.rows is not None), None)
            if table:
                table.rows.append([])
        elif tag == "ol":
            first = _START.match(attributes(rest).get("start", ""))
            new.number = int(first[1]) if first else 1
        elif tag == "li":
            owner = next((x for x in reversed(self.open) if x.tag in _LISTS), None)
            flow.mark = "- "
            if owner and owner.number is not None:
                flow.mark, owner.number = f"{owner.number}. ", owner.number + 1
            flow.indent += len(flow.mark)
        elif tag in ("dd", "blockquote"):
            flow.indent += 2

    def text(self, text: str) -> None:
        top = self.open[-1]
        if not top.shown or (self.counts.get("table") and top.tag in ("table", "tr", *_GROUPS) and not text.strip()):
            return
        text = html.unescape(text)
        if self.counts.get("pre") or self.counts.get("textarea"):
            first, *more = text.replace("\r\n", "\n").split("\n")
            if first:
                top.flow._open_line()
                top.flow.parts.append(first)
            for line in more:
                top.flow.line_end()
                if line:
                    top.flow._open_line()
                    top.flow.parts.append(line)
        else:
            top.flow.text(text)

    def read(self, source: str) -> str:
        """The visible text of a whole page."""
        at = 0
        while at < len(source):
            token = _TOKEN.match(source, at)
            at = token.end()
            tag = token["tag"]
            if tag is None:
                if token[0][:2] not in ("<!", "<?"):
                    self.text(token[0])
            elif not token["shut"]:
                break  # a tag without an end is no text
            elif token["end"]:
                tag = tag.lower()
                if tag == "br":
                    self.start("br", "")
                elif self.counts.get(tag):
                    self.close_last(tag)
                elif tag == "p":
                    self.open[-1].flow.block(2)
            else:
                tag = tag.lower()
                self.start(tag, token["rest"])
                if tag in RAW:
                    end = _RAW_ENDS[tag].search(source, at)
                    stop = end.start() if end else len(source)
                    if tag == "textarea":  # a line end right after its start tag is no part of its text
                        at = _LINE_END.match(source, at).end()
                    self.text(source[at:stop])
                    at = stop
        while len(self.open) > 1:
            self.close()
        return self.flow.done()

    def close_last(self, tag: str) -> None:
        """Close the innermost open element of that tag; cells and tables hold end tags of other elements in."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self.close()
                return
            if self.open[i].tag in WALLS and tag not in WALLS and tag not in ("tr", *_GROUPS):
                return


def visible_text(source: str) -> str:
    """The text that a reader of the page sees."""
    return Page().read(source)


def render(pages: DataFrame, column: str = "html") -> DataFrame:
    """`pages` with `text`, the visible text of the page in `column`.

    A null or empty page has an empty text. Columns other than `text` and all rows are kept.
    """
    shown = per_text("text string", lambda sources: [pa.array([visible_text(x) for x in sources.to_pylist()], pa.string())])
    return pages.withColumn("text", shown(column)["text"])


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of every page."""
    return render(spark.read.parquet(f"{sf_dir}/pages.parquet")).select("page_id", "url", "text")
