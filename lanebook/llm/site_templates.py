"""Extract the main text of web pages by removing site templates.

Each element's subtree is hashed, Spark counts the pages per host that contain each hash, and
recurring subtrees are removed (based on Bar-Yossef and Rajagopalan, "Template Detection via Data
Mining and its Applications", 2002). Frequency counts miss reader comments and do not work on
single-page hosts, so elements that the markup identifies as boilerplate are removed afterwards.

Pages are parsed twice, once for hashing and once for extraction, so the intermediate stages store
and count only hashes, never text.
"""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lower,
    posexplode,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from lanebook.llm.corpus import join_findings
from lanebook.llm.html_tree import Element, Page
from lanebook.llm.tokens import text_udf
from lanebook.operators.joins import lookup_join
from lanebook.runtime.scratch import materialise, scratch_path, staging_area

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

_BOILERPLATE_TAGS = frozenset(("nav", "aside", "footer", "form", "menu", "dialog"))
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "template_chars": pa.int64(), "furniture_chars": pa.int64()}
)


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_site_fraction: float = 0.8
) -> DataFrame:
    """Extract the article from the full HTML of each row (``page_id``, ``url``, ``html``).

    A subtree is part of the template if it occurs on at least ``min_pages`` distinct pages of the
    host. Inside the article it must also occur on at least ``min_site_fraction`` of the host's
    pages, because articles quote each other. The article itself is never removed, however often it
    is duplicated.

    Returns ``page_id``, ``url``, ``text``, and the number of characters removed as template
    (``template_chars``) and as other boilerplate (``furniture_chars``). In ``text``, character
    references are decoded, whitespace is collapsed, and blocks are joined in document order with a
    single newline.

    Null or empty HTML yields empty text. A page without a host has no template. Pages with the same
    content are counted once, so duplicate rows do not affect detection and all get the same result.
    """
    pages = pages.select("page_id", "url", "html")
    key = struct("page_id", xxhash64("url", isnull("url"), "html").alias("digest"))
    joined, findings = join_findings(
        pages,
        _find_recurring_elements(pages, key, min_pages, min_site_fraction),
        "left",
        key,
    )
    extract_udf = arrow_udf(
        _extract_batch, "text string, template_chars long, furniture_chars long"
    )
    result = extract_udf(
        col("html").cast("binary"), findings["recurring"], findings["site_wide"]
    )
    return joined.select("page_id", "url", result.alias("main")).select(
        "page_id", "url", "main.*"
    )


def _find_recurring_elements(
    pages: DataFrame, key: Column, min_pages: int, min_site_fraction: float
) -> DataFrame:
    """Return the ``recurring`` and ``site_wide`` element indices for each page that has any."""
    output_path = scratch_path(pages.sparkSession, "templates")
    with staging_area(pages.sparkSession):
        host = lower(regexp_extract("url", _HOST_PATTERN, 1))
        digests = text_udf(_subtree_digests, "digests array<long>")("html")["digests"]
        hashed_pages = pages.filter(host != "").select(key, xxhash64(host), digests)
        hashed_pages = materialise(hashed_pages.toDF("doc", "host", "digests"))

        distinct_pages = hashed_pages.select("host", "digests").distinct()
        host_counts = distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
        page_digests = distinct_pages.select(
            "host", explode(array_distinct("digests")).alias("digest")
        )
        digest_counts = (
            page_digests.dropna()
            .groupBy("host", "digest")
            .agg(count("*").alias("n_pages"))
        )
        frequent_digests = digest_counts.filter(col("n_pages") >= min_pages).join(
            host_counts, "host"
        )
        # Smooth with a pseudocount of two pages so subtrees on tiny hosts do not look site-wide.
        is_site_wide = col("n_pages") >= min_site_fraction * (col("host_pages") + 2)
        templates = materialise(
            frequent_digests.select("host", "digest", is_site_wide.alias("site_wide"))
        )

        elements = hashed_pages.select(
            "doc", "host", posexplode("digests").alias("element", "digest")
        )
        template_elements = lookup_join(
            elements, templates, ["host", "digest"], salt_by=["doc"]
        )
        indices_by_page = template_elements.groupBy("doc").agg(
            collect_set("element").alias("recurring"),
            collect_set(when(col("site_wide"), col("element"))).alias("site_wide"),
        )
        return materialise(indices_by_page, output_path)


def _subtree_digests(sources: list[bytes]) -> list[list]:
    """Return each page's element digests as signed integers, with null for elements with no text."""
    pages = (Page(source.decode(errors="replace")) for source in sources)
    return [
        [
            [e.digest - 2**63 if e.n_chars else None for e in page.elements]
            for page in pages
        ]
    ]


def _extract_batch(
    sources: pa.Array, recurring: pa.Array, site_wide: pa.Array
) -> pa.Array:
    rows = zip(sources, recurring.to_pylist(), site_wide.to_pylist())
    return pa.array(
        (
            _extract_page(
                Page((source.as_py() or b"").decode(errors="replace")),
                page_recurring or (),
                page_site_wide or (),
            )
            for source, page_recurring, page_site_wide in rows
        ),
        _EXTRACTION_TYPE,
    )


def _extract_page(
    page: Page, recurring: list[int], site_wide: list[int]
) -> tuple[str, int, int]:
    elements, recurring, site_wide = page.elements, set(recurring), set(site_wide)
    roles = [_classify_element(element) for element in elements]
    article, is_declared = _find_article(page, roles, recurring)
    article_range = range(article, elements[article].end)
    article_path = set(_iter_path_to_root(elements, article))

    def is_template(index: int) -> bool:
        return index not in article_path and index in (
            site_wide if index in article_range else recurring
        )

    def is_boilerplate(index: int) -> bool:
        excluded_roles = (
            ("furniture",)
            if index in article_range and is_declared
            else ("furniture", "header")
        )
        return index not in article_path and roles[index] in excluded_roles

    template_mask = _mark_subtrees(elements, is_template)
    boilerplate_mask = _mark_subtrees(elements, is_boilerplate)
    candidate_blocks = [
        block
        for block in page.blocks
        if not boilerplate_mask[block.element]
        and (block.element in article_range or not (is_declared or block.is_link))
    ]
    content_blocks = [
        block for block in candidate_blocks if not template_mask[block.element]
    ]
    if not content_blocks:
        content_blocks = [
            block for block in candidate_blocks if block.element in article_range
        ]
        template_mask[article_range.start : article_range.stop] = [False] * len(
            article_range
        )
    template_chars = sum(
        len(block.text) for block in page.blocks if template_mask[block.element]
    )
    boilerplate_chars = (
        elements[0].n_chars
        - template_chars
        - sum(len(block.text) for block in content_blocks)
    )
    return (
        "\n".join(block.text for block in content_blocks),
        template_chars,
        boilerplate_chars,
    )


def _classify_element(element: Element) -> str | None:
    """Classify an element by its markup: "furniture" (boilerplate), "header", "article" or "main"."""
    tag, words = element.tag, set()
    if element.attributes and tag != "body":
        attributes = dict(_ATTRIBUTE_PATTERN.findall(element.attributes.lower()))
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return "furniture"
        labels = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = set(
            re.findall(
                "[a-z]+", re.sub(r"\b(has|no|with|tag|category)-\S+", "", labels)
            )
        )
    if tag == "main":
        return "main"
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_KEYWORDS:
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    if tag == "article":
        return "article"
    return "main" if words == {"main"} else None


def _find_article(
    page: Page, roles: list[str | None], recurring: set[int]
) -> tuple[int, bool]:
    """Return the index of the article element and whether the markup explicitly declares it.

    Page-specific text has full weight, while links and recurring text only break ties. Without a
    declared article or main element, the element with the most paragraph text is used. A wrapper
    that holds most of the page and its heading or main element is never excluded, regardless of its
    class. Neither is a form that wraps the whole page, as some frameworks generate.
    """
    elements = page.elements
    landmarks = [
        index for index, element in enumerate(elements) if element.tag in ("h1", "main")
    ]

    def is_excluded(index: int) -> bool:
        if roles[index] not in ("furniture", "header"):
            return False
        element = elements[index]
        page_chars = elements[0].n_chars
        if element.tag == "form" and element.n_chars > 0.9 * page_chars > 200:
            return False
        has_landmark = bisect(landmarks, index) < bisect(landmarks, element.end - 1)
        return not (
            element.tag == "div" and has_landmark and element.n_chars > 0.5 * page_chars
        )

    excluded_mask = _mark_subtrees(elements, is_excluded)
    subtree_scores = [0.0] * len(elements)
    paragraph_scores = Counter()
    for index, text, is_link in page.blocks:
        if not excluded_mask[index]:
            weight = len(text) * (0.001 if is_link or index in recurring else 1.0)
            subtree_scores[index] += weight
            is_paragraph = index > 0 and elements[index].end == index + 1
            paragraph_scores[
                elements[index].parent if is_paragraph else index
            ] += weight
    for index in range(len(elements) - 1, 0, -1):
        subtree_scores[elements[index].parent] += subtree_scores[index]

    for role in ("article", "main"):
        candidates = [
            i
            for i, element_role in enumerate(roles)
            if element_role == role and not excluded_mask[i]
        ]
        best = max(candidates, key=subtree_scores.__getitem__, default=None)
        # Guard against a teaser that is marked up as an article when the main content is not.
        if best is not None and subtree_scores[0] - subtree_scores[best] <= max(
            4 * subtree_scores[best], 200
        ):
            return best, True
    return max(paragraph_scores, key=paragraph_scores.get, default=0), False


def _iter_path_to_root(elements: list[Element], index: int) -> Iterator[int]:
    while index >= 0:
        yield index
        index = elements[index].parent


def _mark_subtrees(
    elements: list[Element], predicate: Callable[[int], bool]
) -> list[bool]:
    """Return a mask of the elements that satisfy ``predicate`` or have an ancestor that does."""
    mask = [False] * len(elements)
    for index in range(1, len(elements)):
        mask[index] = mask[elements[index].parent] or predicate(index)
    return mask
