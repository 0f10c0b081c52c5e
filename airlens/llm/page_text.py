"""Extract the main text of web pages with a template learnt from each host's pages."""

from __future__ import annotations

import html as references
import json
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from airlens.llm.text import stored

# Elements inside a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
# Elements that hold one block of text.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr thead tbody tfoot caption figcaption blockquote pre "
                  "address hr summary".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup; without an end tag they run to the page's end.
RAW = set("script style textarea title iframe".split())
# Elements whose content is not shown as text.
UNSHOWN = set("svg template noscript".split())
# Elements and class, id or role words that mark what surrounds an article.
AROUND = set("nav footer aside form dialog menu select button head".split())
AROUND_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "footer menu modal nav navigation navbar newsletter notice notices popup promo related replies share "
                   "sidebar social sponsored subscribe widget".split())
ARTICLE = {"article", "main"}
# Elements that such words only describe.
NEVER_AROUND = ARTICLE | set("html body h1 h2 h3 h4 h5 h6".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Node:
    """A container of the page; siblings with one label are instances of one repeated node."""
    label: str
    tag: str
    around: bool  # an element for what surrounds an article
    named: bool  # called by one of the words, as in class="sidebar"
    described: bool  # has one in a longer name, as in class="with-sidebar"
    article: bool
    parent: int = -1  # its parent's place in the page's list of containers
    place: int = 0
    children: dict[str, "Node"] = field(default_factory=dict)
    digest: int = 0
    size: int = 0


def _end_of_unshown(page: str, tag: str, start: int) -> int:
    """Where the element opened before ``start`` ends; ``start`` itself if it is never closed."""
    depth = 1
    for found in re.compile(rf"<(/?){tag}\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", re.I).finditer(page, start):
        if not found[0].endswith("/>"):
            depth += -1 if found[1] else 1
        if not depth:
            return found.end()
    return start


def parse(page: str | None) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The page's containers, parents first, and its blocks of text in page order with their containers."""
    page = page or ""
    at = Node("", "", False, False, False, False)
    nodes = [at]
    opened: list[tuple[str, Node]] = []
    blocks: list[tuple[Node, str]] = []
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join(references.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((at, text))
            at.digest = xxhash.xxh3_64_intdigest(text.encode(), at.digest)
            at.size += len(text)

    place = 0
    while found := _TAG.search(page, place):
        pieces.append(page[place:found.start()])
        place = found.end()
        close, tag, rest = found[1], (found[2] or "").lower(), found[3] or ""
        if tag == "br":
            pieces.append(" ")
        if not tag or tag == "br":
            continue
        names = " ".join(filter(None, (x for m in _NAMES.findall(rest) for x in m))).lower() if rest else ""
        named = tag not in NEVER_AROUND and not AROUND_WORDS.isdisjoint(names.split())
        described = tag not in NEVER_AROUND and not named and not AROUND_WORDS.isdisjoint(re.split(r"[^a-z]+", names))
        marked = named or described
        if tag in UNSHOWN:
            if not close and not rest.endswith("/"):
                place = _end_of_unshown(page, tag, place)
            continue
        if tag in RAW and not close:
            if ended := re.compile(rf"</{tag}\s*>", re.I).search(page, place):
                place = ended.end()
            else:
                place = len(page)
            continue
        if tag in INLINE and not marked and not (close and any(t == tag for t, _ in opened[-1:])):
            continue
        end_block()
        if tag in VOID or (tag in TEXT_BLOCKS and not marked and not (close and any(t == tag for t, _ in opened[-1:]))):
            continue
        if close:
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == tag:
                    at = opened[depth][1]
                    del opened[depth:]
                    break
            continue
        opened.append((tag, at))
        label = re.sub(r"\d+", "#", f"{tag} {names}".strip())
        if label not in at.children:
            around = at.around or tag in AROUND or (tag == "header" and not at.article)
            at.children[label] = Node(label, tag, around, at.named or named, at.described or described,
                                      at.article or tag in ARTICLE, at.place, len(nodes))
            nodes.append(at.children[label])
        at = at.children[label]
    tail = page[place:]
    pieces.append(re.sub(r"<[/!a-zA-Z][^>]*\Z", "", tail))  # a tag that the page's end cuts off
    end_block()
    return nodes, blocks


def _skeleton(nodes: list[Node]) -> list[list]:
    """[parent's place, label, digest of the text, its size, whether it is marked as standing around an article]."""
    return [[n.parent, n.label, n.digest, n.size, n.named or n.around] for n in nodes]


def _best_chain(pairs: list[tuple[int, int, int]]) -> list[int]:
    """Places of the heaviest pairs (a, b, weight) that rise in both a and b; ``pairs`` rise in a."""
    if all(x[1] < y[1] for x, y in zip(pairs, pairs[1:])):
        return list(range(len(pairs)))
    rank = {b: k for k, b in enumerate(sorted(b for _, b, _ in pairs), 1)}
    best = [(0, -1)] * (len(pairs) + 1)  # binary indexed: the heaviest chain that ends at or before a rank
    before = []
    for k, (_, b, weight) in enumerate(pairs):
        top, at = (0, -1), rank[b] - 1
        while at:
            top = max(top, best[at])
            at &= at - 1
        before.append(top[1])
        at = rank[b]
        while at < len(best):
            best[at] = max(best[at], (top[0] + weight, k))
            at += at & -at
    top, at = (0, -1), len(pairs)
    while at:
        top = max(top, best[at])
        at &= at - 1
    chain, k = [], top[1]
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def match(page: list[list], seed: list[list]) -> list[tuple[int, int]]:
    """Places of nodes matched by simple tree matching: equal labels, in order, as many as possible."""
    def children(tree):
        found: list[dict[str, int]] = [{} for _ in tree]
        for place, (parent, label, *_) in enumerate(tree[1:], 1):
            found[parent][label] = place
        return found
    ours, theirs = children(page), children(seed)
    # Siblings differ in their labels, so each node has one partner at most under a given pair of parents.
    pairs, below = [(0, 0)], []
    for a, b in pairs:
        both = [(x, theirs[b][label]) for label, x in ours[a].items() if label in theirs[b]]
        below.append(range(len(pairs), len(pairs) + len(both)))
        pairs += both
    weight, chosen = [1] * len(pairs), [()] * len(pairs)
    for k in range(len(pairs) - 1, -1, -1):
        chain = _best_chain([(*pairs[c], weight[c]) for c in below[k]])
        chosen[k] = [below[k][c] for c in chain]
        weight[k] += sum(weight[c] for c in chosen[k])
    matched = [0]
    for k in matched:
        matched += chosen[k]
    return [pairs[k] for k in matched]


@F.pandas_udf(StructType([StructField("skeleton", StringType()), StructField("nodes", IntegerType())]))
def _skeletons(pages: pd.Series) -> pd.DataFrame:
    trees = [_skeleton(parse(p)[0]) for p in pages]
    return pd.DataFrame({"skeleton": [json.dumps(t) for t in trees], "nodes": np.array([len(t) for t in trees], "i4")})


@F.pandas_udf(ArrayType(StructType([
    StructField("node", IntegerType()), StructField("digest", StringType()), StructField("size", IntegerType()),
    StructField("named", BooleanType())])))
def _aligned(skeletons: pd.Series, seeds: pd.Series) -> pd.Series:
    out = []
    for page, seed in zip(map(json.loads, skeletons), map(json.loads, seeds)):
        out.append([{"node": b, "digest": str(page[a][2]), "size": page[a][3], "named": page[a][4]}
                    for a, b in match(page, seed) if page[a][2]])
    return pd.Series(out)


def article_text(page: str | None, seed: str | None, constant: list[int], varying: list[int]) -> str:
    """The blocks of a page that belong to its article, one per line.

    Containers that the host's template holds constant go.  So do navigation,
    footers and the like whose text varies, or whose host has too few pages to
    tell.  The rest is weighed by its length:

    - A container described by a word like "sidebar" stays if its text varies
      over the host's pages, or if it holds most of the page.
    - Where marked articles hold at least half of what stays, they are the
      text.  Where they hold less, they are teasers beside it, and all stays.
    - Without such articles, a varying container named "sidebar" or the like
      stays only if it holds most of the page.
    """
    containers, blocks = parse(page)
    fixed, varied = set(), set()
    if blocks and seed and (constant or varying):
        constant, varying = set(constant), set(varying)
        for ours, theirs in match(_skeleton(containers), json.loads(seed)):
            if theirs in constant:
                fixed.add(ours)
            elif theirs in varying:
                varied.add(ours)
    nodes = {n.place: n for n, _ in blocks if not n.around and n.place not in fixed}

    def size(chosen: set[int]) -> int:
        return sum(nodes[k].size for k in chosen)

    named = {k for k, n in nodes.items() if n.named}
    unsure = {k for k, n in nodes.items() if n.described and k not in varied} - named
    kept = nodes.keys() - named - unsure
    if size(unsure) > size(kept):
        kept |= unsure
    article = {k for k in kept if nodes[k].article}
    if article and 2 * size(article) >= size(kept):
        kept = article
    elif size(named & varied) > size(kept):
        kept |= named & varied
    return "\n".join(t for n, t in blocks if n.place in kept)


@F.pandas_udf(StringType())
def _article_texts(pages: pd.Series, seeds: pd.Series, constants: pd.Series, varying: pd.Series) -> pd.Series:
    return pd.Series([article_text(p, s, *([] if x is None else list(x) for x in known))
                      for p, s, *known in zip(pages, seeds, constants, varying)], dtype=object)


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, seed, constant, varying): the page tree others are matched with, and its nodes by whether their text varies.

    The seed is the host's page with most containers.  Every page of the host
    is aligned with it.  A node is constant when all pages that hold it have
    one text there, beside different texts that together are at least as long.
    So copies of one article stay an article, whatever menus and adverts
    surround them.
    """
    trees = stored(pages.select(host_of(F.col("url")).alias("host"), _skeletons("html").alias("t"))
                   .select("host", "t.*").groupBy("host", "skeleton", "nodes").count(), "page-trees")
    seeds = stored(trees.groupBy("host").agg(
        F.max_by("skeleton", F.struct("nodes", "skeleton")).alias("seed")), "host-seeds")
    aligned = stored(trees.join(seeds, "host").select("host", _aligned("skeleton", "seed").alias("at")), "aligned-pages")
    same = F.col("low") == F.col("high")
    nodes = stored(aligned.select("host", F.explode("at").alias("at")).groupBy("host", "at.node").agg(
        F.count("*").alias("n"), F.min("at.digest").alias("low"), F.max("at.digest").alias("high")).where("n > 1")
        .groupBy("host").agg(F.collect_list(F.when(same, F.col("node"))).alias("same"),
                             F.collect_list(F.when(~same, F.col("node"))).alias("varying")), "host-nodes")
    beside = F.filter("at", lambda x: F.array_contains("varying", x["node"]) & ~x["named"])
    fixed = (aligned.join(nodes, "host").select(
        "host", F.xxhash64(F.transform(beside, lambda x: x["digest"])).alias("beside"),
        F.aggregate(beside, F.lit(0).cast("long"), lambda total, x: total + x["size"]).alias("beside_size"),
        F.explode(F.filter("at", lambda x: F.array_contains("same", x["node"]))).alias("at"))
        .where("beside_size > 0").select("host", "at.node", "at.size", "beside", "beside_size").distinct()
        .groupBy("host", "node").agg(F.count("*").alias("n"), F.max("size").alias("size"), F.sum("beside_size").alias("others"))
        .where("n > 1 and others >= size").groupBy("host").agg(F.collect_list("node").alias("constant")))
    return seeds.join(fixed, "host", "left").join(nodes.select("host", "varying"), "host", "left")


def extract_text(pages: DataFrame, result: str = "text") -> DataFrame:
    """Add the main text of each page (url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks.  Null and empty pages give an
    empty text; pages without a host share one template; repeated pages count
    once in a template.  Other columns pass unchanged; an existing column of
    that name is replaced.
    """
    templates = stored(host_templates(pages), "host-templates").select(F.col("host").alias("_host"), "seed", "constant", "varying")
    joined = pages.drop(result).withColumn("_host", host_of(F.col("url"))).join(
        templates.withColumnsRenamed({"seed": "_seed", "constant": "_constant", "varying": "_varying"}), "_host", "left")
    return joined.withColumn(result, _article_texts("html", "_seed", "_constant", "_varying")).drop(
        "_host", "_seed", "_constant", "_varying")
