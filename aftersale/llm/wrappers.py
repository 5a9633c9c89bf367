"""Extract articles with wrappers inferred per host (Crescenzi, Mecca and Merialdo, VLDB 2001).

A wrapper is a union-free regular expression over a page's elements and text nodes. It is initialized from one page and
aligned with each subsequent page. A text mismatch turns a constant into a slot, a recurring run of siblings becomes a
repeated group, and elements present on only one side become optional. The resulting wrapper identifies the element
that holds the variable content and the text nodes that belong to the template.

Two wrappers can be aligned in the same way as a wrapper and a page, so each task generalises its own pages and only
wrappers are shuffled and merged. Every page contributes, and no task has to collect all of a host's pages.

An id or class name that occurs on only one page of a host says nothing about the template. Such elements collapse into
one wildcard per tag, written ``tag *``, so wrapper size grows with the shared names rather than with every anchor.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from aftersale.llm.corpus import map_records, coalesce_empty, materialize
from aftersale.llm.markup import CONTAINER_TAGS, Block, tag_of, extract_text_blocks

Path = tuple[str, ...]

TEXT = "#text"
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PAGE_BATCH_SIZE = 1024
_MERGE_SALT_BUCKETS = 32
_WRAPPERS_SCHEMA = "host string, wrapper string"


@dataclass
class Term:
    """An element with child terms, or a text node. A text node is a constant if ``digest`` is set, otherwise a slot.

    Adjacent ``repeated`` terms form one repeated group. ``page`` is the id of one of the pages containing the term.
    """

    name: str
    children: list["Term"] = field(default_factory=list)
    digest: int | None = None
    chars: int = 0
    seen: int = 1
    optional: bool = False
    repeated: bool = False
    page: int = 0

    def walk(self, path: Path = ()) -> Iterator[tuple[Path, "Term"]]:
        yield path, self
        for child in self.children:
            yield from child.walk(path if child.name == TEXT else (*path, child.name))

    def __str__(self) -> str:
        if self.name == TEXT:
            pattern = "#slot" if self.digest is None else "#constant"
        else:
            runs = groupby(self.children, lambda child: child.repeated)
            pattern = "".join(
                ("({})+" if repeated else "{}").format("".join(map(str, run)))
                for repeated, run in runs
            )
            pattern = f"<{self.name}>{pattern}</>" if self.name else pattern
        return f"({pattern})?" if self.optional else pattern


def infer_wrappers(pages: DataFrame, min_support: int = 3) -> DataFrame:
    """Infer each host's wrapper ``expression``, ``article`` path and ``template`` text paths.

    Every host gets a row, regardless of page complexity. Constant text is part of the template if it occurs at least
    ``min_support`` times. In a path, ``tag *`` matches any named element of that tag that is not listed in ``names``.
    """
    samples = map_records(
        _with_host(pages).filter("host <> ''").select("host", "html"),
        _infer_page_wrappers,
        f"{_WRAPPERS_SCHEMA}, names array<string>",
    )
    samples = materialize(
        samples.withColumn("page", monotonically_increasing_id()), "page-wrappers"
    )
    names = samples.select("host", "page", explode("names").alias("name"))
    support = names.groupBy("host", "name").agg(
        F.count("*").alias("pages"), F.min("page").alias("page")
    )
    singleton_names = (
        support.filter("pages = 1")
        .groupBy("page")
        .agg(collect_list("name").alias("one_offs"))
    )
    annotated = samples.join(singleton_names, "page", "left").select(
        "host", "wrapper", "page", "one_offs"
    )
    batch_wrappers = map_records(annotated, _generalise_pages, _WRAPPERS_SCHEMA)
    salted = batch_wrappers.repartition(
        "host", pmod(xxhash64("wrapper"), lit(_MERGE_SALT_BUCKETS))
    )
    partial_wrappers = map_records(
        salted.sortWithinPartitions("host"),
        lambda rows: _serialize_wrappers(_merge_by_host(rows)),
        _WRAPPERS_SCHEMA,
    )

    def finalize_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, wrapper in _merge_by_host(rows):
            article_path, template_paths = _find_content_paths(
                _common_layout(wrapper), min_support
            )
            steps = set(article_path).union(*template_paths)
            known_names = {
                term.name
                for _, term in wrapper.walk()
                if f"{tag_of(term.name)} *" in steps
            }
            yield host, str(wrapper), article_path, template_paths, sorted(known_names)

    return map_records(
        partial_wrappers.repartition("host").sortWithinPartitions("host"),
        finalize_wrappers,
        "host string, expression string, article array<string>, template array<array<string>>, names array<string>",
    )


def extract_articles(
    pages: DataFrame, wrappers: DataFrame | None = None, broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, inferring wrappers from the pages if none are given.

    A page that has no host or wrapper, or does not match its wrapper, falls back to a single-page wrapper. Null or
    empty html yields empty text; long, deeply nested and malformed pages are parsed in full. Duplicate rows and rows
    with a null page_id each get a result. Other columns are ignored, and empty input produces no rows.

    Wrappers totalling at most ``broadcast_bytes`` are broadcast to avoid shuffling the pages. Above that size, a salted
    sort-merge join spreads each host's pages over several buckets.
    """
    rules = infer_wrappers(pages) if wrappers is None else wrappers
    names = col("names") if "names" in rules.columns else array().cast("array<string>")
    rules = materialize(
        rules.select("host", "article", "template", names.alias("names")), "wrappers"
    )
    size_bytes = rules.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= broadcast_bytes:
        joined = _with_host(pages).join(broadcast(rules), "host", "left")
    else:
        salted_rules = rules.withColumn(
            "lane", explode(sequence(lit(0), lit(_MERGE_SALT_BUCKETS - 1)))
        )
        salted_pages = _with_host(pages).withColumn(
            "lane", pmod(F.hash("page_id", "url"), lit(_MERGE_SALT_BUCKETS))
        )
        joined = salted_pages.join(salted_rules.hint("merge"), ["host", "lane"], "left")
    joined = joined.select("page_id", "url", "html", "article", "template", "names")
    return map_records(
        joined, _extract_partition, "page_id long, url string, text string"
    )


def infer_page_wrapper(blocks: list[Block], name: str = "", depth: int = 0) -> Term:
    """Infer the wrapper of one page. Siblings from an element's first to its last occurrence form a repeated group."""
    terms = []
    for step, run in groupby(
        blocks, lambda block: block.path[depth] if len(block.path) > depth else TEXT
    ):
        run = list(run)
        if step == TEXT:
            is_constant = all(block.text == run[0].text for block in run)
            non_link_chars = sum(len(block.text) - block.link_chars for block in run)
            digest = xxh3_64_intdigest(run[0].text.encode()) if is_constant else None
            terms.append(
                Term(TEXT, digest=digest, chars=non_link_chars, repeated=len(run) > 1)
            )
        else:
            terms.append(infer_page_wrapper(run, step, depth + 1))
    element = Term(name, _collapse_siblings(terms))
    if name and [child.name for child in element.children] == [TEXT]:
        # Consecutive blocks with the same path come from sibling elements.
        element.repeated, element.children[0].repeated = (
            element.children[0].repeated,
            False,
        )
    return element


def align(wrapper: Term, sample: Term) -> Term:
    """Generalise ``wrapper`` in place so that it also matches everything ``sample`` matches."""
    wrapper.digest = wrapper.digest if wrapper.digest == sample.digest else None
    wrapper.chars += sample.chars
    wrapper.seen += sample.seen
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper_children, sample_children = (
        {child.name: child for child in term.children} for term in (wrapper, sample)
    )
    for name in wrapper_children.keys() & sample_children.keys():
        align(wrapper_children[name], sample_children[name])
    left = list(wrapper_children)
    right = list(sample_children)
    if left != right:
        merged_names = []
        for op, left_start, left_end, right_start, right_end in SequenceMatcher(
            None, left, right, False
        ).get_opcodes():
            merged_names += left[left_start:left_end] + (
                right[right_start:right_end] if op != "equal" else []
            )
        terms = sample_children | wrapper_children
        first_indices = {}
        for name in wrapper_children.keys() ^ sample_children.keys():
            terms[name].optional = True
        for index, name in enumerate(merged_names):
            if (first_index := first_indices.setdefault(name, index)) < index:
                # Wrappers are union-free, so reordered elements are matched by a repeated group of optional terms.
                for member in merged_names[first_index:index]:
                    terms[member].optional = terms[member].repeated = True
        wrapper.children = [terms[name] for name in first_indices]
    return wrapper


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(coalesce_empty("url"), _HOST_PATTERN, 1))
    return pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce_empty("html").alias("html"),
        host.alias("host"),
    )


def _collapse_siblings(siblings: Iterable[Term]) -> list[Term]:
    """Merge one page's siblings by name, marking terms from a name's first to its last occurrence as repeated."""
    terms: dict[str, Term] = {}
    group_ends, end = {}, 0
    for term in siblings:
        if terms.setdefault(term.name, term) is not term:
            for _, subterm in term.walk():
                subterm.seen = 0
            align(terms[term.name], term)
            group_ends[term.name] = len(terms)
    for index, term in enumerate(terms.values()):
        end = max(end, group_ends.get(term.name, 0))
        term.repeated |= index < end
    return list(terms.values())


def _wildcard_step(step: str) -> str:
    """Replace a path step's id or class name with ``*``. Unnamed elements keep their index."""
    tag, _, name = step.partition(" ")
    return step if len(name) < 2 and not name.isalpha() else f"{tag} *"


def _wildcard_names(wrapper: Term, names: set[str]) -> Term:
    wrapper.name = (
        _wildcard_step(wrapper.name) if wrapper.name in names else wrapper.name
    )
    wrapper.children = _collapse_siblings(
        _wildcard_names(child, names) for child in wrapper.children
    )
    return wrapper


def _serialize_wrappers(
    wrappers: Iterable[tuple[str, Term]],
) -> Iterator[tuple[str, str]]:
    return ((host, json.dumps(wrapper, default=vars)) for host, wrapper in wrappers)


def _load(wrapper_json: str) -> Term:
    return json.loads(wrapper_json, object_hook=lambda fields: Term(**fields))


def _infer_page_wrappers(pages: Iterator[tuple]) -> Iterator[tuple]:
    for host, html in pages:
        wrapper = infer_page_wrapper(extract_text_blocks(html))
        yield host, json.dumps(wrapper, default=vars), sorted(
            {term.name for _, term in wrapper.walk()}
        )


def _generalise_pages(samples: Iterator[tuple]) -> Iterator[tuple]:
    wrappers: dict[str, Term] = {}
    for count, (host, wrapper_json, page, singleton_names) in enumerate(samples, 1):
        sample = _load(wrapper_json)
        # Every page contains the root, so a singleton root means the host has only one page. Keep all of its names.
        if singleton_names and sample.name not in singleton_names:
            _wildcard_names(sample, set(singleton_names))
        for _, term in sample.walk():
            term.seen, term.page = 1, page
        wrappers[host] = align(wrappers[host], sample) if host in wrappers else sample
        # Alignment gets more expensive as a wrapper grows, so flush each batch to the merge stage.
        if count % _PAGE_BATCH_SIZE == 0:
            yield from _serialize_wrappers(wrappers.items())
            wrappers = {}
    yield from _serialize_wrappers(wrappers.items())


def _merge_by_host(rows: Iterator[tuple]) -> Iterator[tuple[str, Term]]:
    for host, group in groupby(rows, itemgetter(0)):
        yield host, reduce(align, (_load(wrapper_json) for _, wrapper_json in group))


def _common_layout(wrapper: Term) -> Term:
    """Prune single-page terms if few pages have them, so that even a long outlier cannot change the article path."""

    def prune_singletons(term: Term) -> Term:
        return replace(
            term,
            children=[
                prune_singletons(child) for child in term.children if child.seen > 1
            ],
        )

    outlier_pages = {term.page for _, term in wrapper.walk() if term.seen == 1}
    max_slot_support = max(
        (term.seen for _, term in wrapper.walk() if term.chars and term.digest is None),
        default=0,
    )
    return (
        prune_singletons(wrapper)
        if 2 * len(outlier_pages) < max_slot_support
        else wrapper
    )


def _find_content_paths(wrapper: Term, min_support: int) -> tuple[Path, list[Path]]:
    """Return the path of the element containing the article and the paths of the template text within it."""

    def is_template(term: Term) -> bool:
        return term.digest is not None and term.seen >= min_support

    def count_content_chars(term: Term) -> int:
        return sum(
            subterm.chars for _, subterm in term.walk() if not is_template(subterm)
        )

    path, article = (), wrapper
    for tag in ("main", "article"):
        if candidates := [
            (term_path, term)
            for term_path, term in article.walk(path)
            if tag_of(term.name) == tag
        ]:
            path, article = max(
                candidates,
                key=lambda candidate: (count_content_chars(candidate[1]), candidate[0]),
            )
    # Descend into the container with most of the non-template text, but never past the headline or a paragraph.
    while tag_of(article.name) != "article" and not any(
        tag_of(child.name) in ("h1", "p") and count_content_chars(child)
        for child in article.children
    ):
        largest = max(article.children, key=count_content_chars, default=None)
        if (
            not largest
            or tag_of(largest.name) not in CONTAINER_TAGS
            or 5 * count_content_chars(largest) <= 3 * count_content_chars(article)
        ):
            break
        path, article = (*path, largest.name), largest
    # If constants outweigh slots, the pages are duplicates of one article and the constants are its content.
    is_duplicate = 2 * count_content_chars(article) < sum(
        term.chars for _, term in article.walk()
    )
    return path, (
        []
        if is_duplicate
        else sorted(
            term_path for term_path, term in article.walk(path) if is_template(term)
        )
    )


def _extract_partition(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html, article_path, template_paths, names in pages:
        blocks = extract_text_blocks(html)
        text = article_path is not None and _extract_article_text(
            _normalize_block_paths(blocks, set(names or ())),
            article_path,
            template_paths,
        )
        yield page_id, url, text or _extract_article_text(
            blocks, *_find_content_paths(infer_page_wrapper(blocks), min_support=2)
        )


def _normalize_block_paths(blocks: list[Block], names: set[str]) -> list[Block]:
    """Rewrite block paths to use the wrapper's wildcard steps."""

    def normalize_step(step: str) -> str:
        return (
            _wildcard_step(step)
            if step not in names and _wildcard_step(step) in names
            else step
        )

    return (
        [
            block._replace(path=tuple(map(normalize_step, block.path)))
            for block in blocks
        ]
        if names
        else blocks
    )


def _extract_article_text(
    blocks: list[Block], article_path: Path, template_paths: list[Path]
) -> str:
    """Concatenate the article's blocks, dropping link-heavy ones as navigation unless its path has an article tag."""
    article_path, excluded_paths = tuple(article_path), set(map(tuple, template_paths))
    has_article_tag = "article" in map(tag_of, article_path)
    content = (
        block
        for block in blocks
        if block.path[: len(article_path)] == article_path
        and block.path not in excluded_paths
    )
    return " ".join(
        block.text
        for block in content
        if has_article_tag or 10 * block.link_chars < 7 * len(block.text)
    )
