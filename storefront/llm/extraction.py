"""Main text of web pages by wrapper induction.

Pages of one host share a template.  The trees of their elements are aligned by simple tree matching with the
host's commonest tree; nodes that hold the same text on most pages belong to the template, and slots whose text
varies hold content.  What elements say about themselves (navigation, adverts, forms) is respected too.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Generator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.staging import in_batches

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset("head nav footer aside form button select menu dialog".split())
SKIPPED_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|side-?bar|menu|nav|navbar|navigation|"
                           r"breadcrumbs?|footer|cookies?|consent|notices?|comments?|disqus|respond|share|social|related|newsletter|"
                           r"pop-?up|modal|subscribe)(?:$|[\s_-])", re.I)
MAIN = frozenset(["article", "main"])
# Elements that end an open element of the first set when they begin.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


# Pages are dealt out so that no host puts much more than this fraction of them in one place.
HOST_PARTS = 1000


@dataclass
class Node:
    """A block element; runs of alike siblings count as one node."""

    name: str
    at: int
    children: list[Node] = field(default_factory=list)


def read_page(page: str | None) -> tuple[Node, list[tuple[int, bool, bool, str]]]:
    """The tree of block elements, and the text blocks as (node, in the main element, skipped, text)."""
    root = Node("page", 0)
    count, blocks, words = 1, [], []
    stack = [(root, "page", False, False)]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            node, _, main, skipped = stack[-1]
            blocks.append((node.at, main, skipped, text))

    for token in TOKEN.finditer(page or ""):
        tag = token[3]
        if not tag:
            if token[1] or token[0].startswith(("<!", "<?")):
                continue
            words.append(token[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        end_block()
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][1] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in VOID:
            continue
        closed = CLOSES.get(tag, {"p"} if tag not in ("tbody", "thead") else set())
        while len(stack) > 1 and stack[-1][1] in closed:
            stack.pop()
        parent, _, main, skipped = stack[-1]
        said = " ".join(x for m in NAMES.findall(token[4]) for x in m if x)
        main = main or tag in MAIN
        skipped = skipped or tag in SKIPPED or tag == "header" and not main or tag not in ("html", "body") and bool(SKIPPED_NAMES.search(said))
        name = tag + ("." + re.sub(r"[^\w-]+", ".", re.sub(r"\d+", "0", said)) if said else "")
        node = parent.children[-1] if parent.children and parent.children[-1].name == name else None
        if not node:
            node, count = Node(name, count), count + 1
            parent.children.append(node)
        if not token[4].endswith("/"):
            stack.append((node, tag, main, skipped))
    end_block()
    return root, blocks


def write_tree(node: Node) -> str:
    """A tree as text: a name, then its children in brackets."""
    out, todo = [], [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        out.append(part.name)
        if part.children:
            # Children and the signs between them, last one first.
            todo.append(")")
            for child in reversed(part.children):
                todo += [child, " "]
            todo[-1] = "("
    return "".join(out)


def read_tree(text: str) -> Node:
    """The tree that :func:`write_tree` wrote, with nodes numbered in page order."""
    top = Node("", -1)
    open_, last = [top], top
    for at, (bracket, name) in enumerate(m for m in re.findall(r"([()])|([^() ]+)", text)):
        if bracket == "(":
            open_.append(last)
        elif bracket:
            open_.pop()
        else:
            last = Node(name, at)
            open_[-1].children.append(last)
    number = 0
    todo = [top.children[0]]
    while todo:
        node = todo.pop()
        node.at, number = number, number + 1
        todo.extend(reversed(node.children))
    return top.children[0]


def _match(a: Node, b: Node) -> Generator[tuple[Node, Node], tuple, tuple]:
    """Match two trees of one name, asking for the matches of their children: the number of pairs, and the pairs nested."""
    best = [[(0, ())] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            n, pairs = (yield x, y) if x.name == y.name else (0, ())
            corner = best[i - 1][j - 1]
            best[i][j] = max(best[i - 1][j], best[i][j - 1], (corner[0] + n, (corner[1], pairs)), key=lambda m: m[0])
    n, pairs = best[-1][-1]
    return n + 1, ((a.at, b.at), pairs)


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most node pairs that keep names, ancestors and order, with the pairs.

    Open matches wait in a list instead of in nested calls, so trees may be of any depth.
    """
    if a.name != b.name:
        return 0, []
    waiting, answer = [_match(a, b)], None
    while waiting:
        try:
            waiting.append(_match(*waiting[-1].send(answer)))
            answer = None
        except StopIteration as done:
            waiting.pop()
            answer = done.value
    pairs, todo = [], [answer[1]]
    while todo:
        part = todo.pop()
        if part and isinstance(part[0], int):
            pairs.append(part)
        else:
            todo.extend(part)
    return answer[0], pairs


@functools.lru_cache(maxsize=10_000)
def aligned(tree: str, model: str) -> dict[int, int]:
    """For each node of ``tree`` the matching node of ``model``, where there is one."""
    return dict(match_trees(read_tree(tree), read_tree(model))[1])


def _host(url):
    return F.lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def learn_wrappers(pages: DataFrame, share: float = 0.5, least: int = 4) -> DataFrame:
    """Each host's template from ``pages`` (url, html): host, model (its commonest tree) and fixed (node and text hash).

    A text is fixed if it stands in one node on over ``share`` of the host's different pages, ``least`` at
    the lowest.  Only trees and hashes of texts move between machines.
    """
    @F.arrow_udf("struct<tree:string,texts:array<struct<node:int,text:bigint>>>")
    def outline(pages_: pa.Array) -> pa.Array:
        import xxhash

        out = []
        for page in pages_.to_pylist():
            root, blocks = read_page(page)
            out.append({"tree": write_tree(root), "texts": [
                {"node": at, "text": xxhash.xxh64_intdigest(text) - (1 << 63)} for at, _, skipped, text in blocks if not skipped]})
        return pa.array(out, pa.struct([("tree", pa.string()), ("texts", pa.list_(pa.struct([("node", pa.int32()), ("text", pa.int64())])))]))

    # Copies of a page say nothing about its template.
    outlines = in_batches(pages).select(_host("url").alias("host"), outline.asNondeterministic()("html").alias("o")).select("host", "o.*").distinct()
    trees = outlines.groupBy("host", "tree").agg(F.count("*").alias("n"))
    models = trees.groupBy("host").agg(F.max_by("tree", F.struct("n", "tree")).alias("model"), F.sum("n").alias("pages"))

    @F.arrow_udf("int")
    def node_of(tree: pa.Array, model: pa.Array, node: pa.Array) -> pa.Array:
        return pa.array([aligned(t, m).get(n) for t, m, n in zip(tree.to_pylist(), model.to_pylist(), node.to_pylist())], pa.int32())

    texts = outlines.select("host", "tree", F.explode(F.array_distinct("texts")).alias("t")).groupBy("host", "tree", "t.node", "t.text").agg(F.count("*").alias("n"))
    # Most texts are rare and can't be fixed; only the others are aligned.
    texts = texts.withColumn("all", F.sum("n").over(Window.partitionBy("host", "text"))).where(F.col("all") >= least).drop("all")
    placed = texts.join(models, "host").select("host", "pages", "n", "text", node_of("tree", "model", "node").alias("node"))
    fixed = (placed.where("node is not null").groupBy("host", "node", "text").agg(F.sum("n").alias("n"), F.first("pages").alias("pages"))
             .where((F.col("n") > share * F.col("pages")) & (F.col("n") >= least))
             .groupBy("host").agg(F.collect_list(F.struct("node", "text")).alias("fixed")))
    return models.select("host", "model").join(fixed, "host")


def main_text(page: str | None, model: str | None = None, fixed: frozenset[tuple[int, int]] = frozenset()) -> str:
    """The page's content blocks in page order, joined by blank lines.

    Content is every slot that the wrapper (``model`` and ``fixed`` of :func:`learn_wrappers`) doesn't call fixed.
    If at least half of its characters stand in article or main elements, the rest are surroundings and go too.
    """
    import xxhash

    root, blocks = read_page(page)
    blocks = [b for b in blocks if not b[2]]
    if fixed:
        node = aligned(write_tree(root), model)
        blocks = [b for b in blocks if (node.get(b[0]), xxhash.xxh64_intdigest(b[3]) - (1 << 63)) not in fixed]
    inside = [b for b in blocks if b[1]]
    if 2 * sum(len(b[3]) for b in inside) >= sum(len(b[3]) for b in blocks):
        blocks = inside
    return "\n\n".join(b[3] for b in blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    References are decoded, white space inside a block becomes one blank.  A null or empty page has an empty
    text.  Pages without a host form a host of their own.
    """
    @F.arrow_udf("string")
    def text(pages_: pa.Array, model: pa.Array, fixed: pa.Array) -> pa.Array:
        known = [frozenset((x["node"], x["text"]) for x in f or ()) for f in fixed.to_pylist()]
        return pa.array([main_text(*x) for x in zip(pages_.to_pylist(), model.to_pylist(), known)], pa.string())

    rows = pages.select("page_id", "url", "html", _host("url").alias("host"))
    # Large hosts are split, each part with a copy of the wrapper. Fewer than HOST_PARTS hosts can be that large.
    parts = F.ceil(F.col("count") * HOST_PARTS / F.lit(max(pages.count(), 1)))
    large = F.broadcast(rows.groupBy("host").count().select("host", parts.cast("int").alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    wrappers = learn_wrappers(pages).join(large, "host", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    rows = rows.join(large, "host", "left").withColumn("part", F.pmod(F.hash("page_id", "url"), parts)).join(wrappers, ["host", "part"], "left")
    return rows.select("page_id", "url", text.asNondeterministic()("html", "model", "fixed").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
