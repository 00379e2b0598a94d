"""Extract the main article from a web page by scoring its DOM tree.

Each paragraph is scored by its length and comma count. The score propagates in full to its container, and
with decreasing weights to further ancestors. A container's total is then discounted by its link density.
The highest-scoring container is selected, along with any siblings that score well or look like prose.
Boilerplate (menus, footers, adverts, comments) identified by tag, class or heading is excluded from both
scoring and output.
"""

import re
from collections import Counter
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from keepline.llm.frames import map_column
from keepline.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    TextRun,
    get_containing_block,
    parse_html,
)

# Tags and class/id/role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset("ad ads adsense advert promo sponsor sponsored".split())
_COMMENT_WORDS = frozenset("comment disqus replies reply".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    _COMMENT_WORDS,
    "alert alertdialog banner breadcrumb complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup related "
    "search share sharing side sidebar signup social subscribe toolbar topbar widget".split(),
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_TITLE_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _TITLE_WORDS | {"content", "main"}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords that are unambiguous even as substrings, as in 'commentlist'.
_COMPOUND_KEYWORD_PATTERN = re.compile(
    r"advert|breadcrumb|comment(?!ary)|footer|navbar|newsletter|sidebar"
)
# Modifier classes that describe an element's features or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\bcomments[-_](?:open|closed)\b"
)
# Headings that introduce reader comments, in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments|kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|\d+ (?:comment|reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_COMMAS = ",，、،"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5


class _TextBlock(NamedTuple):
    box: Element
    text: str
    link_chars: int


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return each row's `page_id`, `url` and the `text` that `extract_main_text` extracts from its full `html`.

    A null or empty page yields an empty string. Null keys and duplicate rows pass through unchanged, and other
    columns are ignored. No shuffle occurs unless the input has fewer partitions than there are cores.
    """

    def extract_batch(pages_html: pa.Array) -> list[pa.Array]:
        encoded_pages = pages_html.fill_null("").cast(pa.binary()).to_pylist()
        return [
            pa.array(
                (
                    extract_main_text(page.decode(errors="replace"))
                    for page in encoded_pages
                ),
                pa.string(),
            )
        ]

    return map_column(pages, ["page_id", "url"], "html", extract_batch, "text string")


def extract_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with entities decoded and whitespace collapsed.

    Malformed markup is parsed on a best-effort basis, at any nesting depth. Score ties go to the first container.
    """
    elements, runs = parse_html(html)
    boilerplate = _find_boilerplate(elements, runs)
    blocks = _blocks([run for run in runs if run.element not in boilerplate])
    if not blocks:
        return ""
    char_counts = Counter()
    link_char_counts = Counter()
    raw_scores = Counter()
    for block in blocks:
        char_counts[block.box] += len(block.text)
        link_char_counts[block.box] += block.link_chars
        _propagate_score(block, raw_scores)
    for element in reversed(elements[1:]):
        if element in char_counts:
            char_counts[element.parent] += char_counts[element]
            link_char_counts[element.parent] += link_char_counts[element]
    link_densities = {
        element: link_char_counts[element] / char_counts[element]
        for element in elements
        if element in char_counts
    }
    title_containers = {block.box.box for block in blocks if block.box.tag == "h1"}
    title_containers = {
        element
        for element in title_containers
        if 2 * char_counts[element]
        > char_counts[elements[0]] - link_char_counts[elements[0]]
    }
    scores = {
        element: (
            raw_scores[element]
            + _ARTICLE_BONUS
            * (element in title_containers or _has_article_marker(element))
        )
        * (1 - link_density)
        for element, link_density in link_densities.items()
        if element in raw_scores
    }

    article_elements = _select_article_containers(
        max(scores, key=scores.get), scores, link_densities, char_counts
    )
    for element, link_density in link_densities.items():
        is_menu = (
            link_density > _MENU_LINK_DENSITY
            and element.tag in CONTAINER_TAGS
            and element.tag not in ("td", "th", "tr")
        )
        if element.parent in article_elements and not is_menu:
            article_elements.add(element)
    return "\n".join(block.text for block in blocks if block.box in article_elements)


def _tokenize_element_names(element: Element) -> set[str]:
    if not element.names:
        return set()
    names = _MODIFIER_CLASS_PATTERN.sub("", element.names)
    return {
        *map(str.lower, _NAME_WORD_PATTERN.findall(names)),
        *_COMPOUND_KEYWORD_PATTERN.findall(names.lower()),
    }


def _has_article_marker(element: Element) -> bool:
    return element.tag in _ARTICLE_TAGS or not _ARTICLE_WORDS.isdisjoint(
        _tokenize_element_names(element)
    )


def _get_boilerplate_markers(element: Element) -> set[str]:
    """Return the element's boilerplate markers. Inside a paragraph only advert keywords count; others are styling."""
    is_inline = (
        element.box.tag in PARAGRAPH_TAGS
        and get_containing_block(element) is not element
    )
    keywords = _tokenize_element_names(element) & (
        _ADVERT_WORDS if is_inline else _BOILERPLATE_WORDS
    )
    return keywords | ({element.tag} & _BOILERPLATE_TAGS)


def _find_boilerplate(elements: list[Element], runs: list[TextRun]) -> set[Element]:
    """Return the elements that have boilerplate markers or a comments heading, and all their descendants.

    Article headers, which contain the title, and wrappers around the article are exempt.
    """
    markers = {
        element: element_markers
        for element in elements[1:]
        if (element_markers := _get_boilerplate_markers(element))
    }
    markers |= dict.fromkeys(_find_comment_sections(runs), {"comment"})
    wrappers = _find_article_wrappers(elements, runs, markers)
    boilerplate, article_elements = set(), set()
    for element in elements[1:]:
        if element.tag in _ARTICLE_TAGS or element.parent in article_elements:
            article_elements.add(element)
        is_article_header = markers.get(element) == {"header"} and (
            element in article_elements
            or _tokenize_element_names(element) & _TITLE_WORDS
        )
        if (
            element.parent in boilerplate
            or element in markers
            and not (is_article_header or element in wrappers)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_comment_sections(runs: list[TextRun]) -> set[Element]:
    """Return the containers whose first text is a comments heading (h2-h6), such as '3 comments'."""
    comment_sections, visited = set(), set()
    for run in runs:
        if text := run.text.strip():
            tag = get_containing_block(run.element).tag
            element = run.element
            is_comments_heading = (
                tag in HEADING_TAGS
                and tag != "h1"
                and _COMMENTS_HEADING_PATTERN.fullmatch(text)
            )
            while element.parent is not None and element not in visited:
                visited.add(element)
                if is_comments_heading and element.tag in CONTAINER_TAGS:
                    comment_sections.add(element)
                element = element.parent
    return comment_sections


def _find_article_wrappers(
    elements: list[Element], runs: list[TextRun], markers: dict[Element, set[str]]
) -> set[Element]:
    """Return boilerplate-marked elements that wrap the article, such as a 'sidebar-layout' or a page-wide form.

    A wrapper contains an `h1` or `main` element and most of the non-comment prose. If the page has neither
    tag, a wrapper must contain all such prose, and either be a form or contain an `article`.
    """
    prose_chars = Counter()
    title_ancestors = set()
    article_ancestors = set()
    for run in runs:
        prose_chars[run.element] += (
            0
            if run.is_link or get_containing_block(run.element).tag in HEADING_TAGS
            else len(run.text.strip())
        )
    for element in reversed(elements[1:]):
        if element not in title_ancestors and not _COMMENT_WORDS.isdisjoint(
            markers.get(element, ())
        ):
            prose_chars[element] = 0
        prose_chars[element.parent] += prose_chars[element]
        if element.tag in ("h1", "main") or element in title_ancestors:
            title_ancestors.add(element.parent)
        if element.tag == "article" or element in article_ancestors:
            article_ancestors.add(element.parent)
    total_prose_chars = prose_chars[elements[0]]
    if title_ancestors:
        return {
            element
            for element in markers
            if element in title_ancestors
            and 2 * prose_chars[element] > total_prose_chars
        }
    candidates = (
        element
        for element in markers
        if element.tag == "form" or element in article_ancestors
    )
    return {
        element
        for element in candidates
        if prose_chars[element] == total_prose_chars > 0
    }


def _blocks(runs: list[TextRun]) -> list[_TextBlock]:
    blocks = []
    for _, block_runs in groupby(runs, attrgetter("block")):
        block_runs = list(block_runs)
        if text := " ".join("".join(run.text for run in block_runs).split()):
            link_text = " ".join(
                word for run in block_runs if run.is_link for word in run.text.split()
            )
            blocks.append(
                _TextBlock(
                    get_containing_block(block_runs[0].element),
                    text,
                    min(len(link_text), len(text)),
                )
            )
    return blocks


def _propagate_score(block: _TextBlock, raw_scores: Counter) -> None:
    length = len(block.text)
    block_score = (
        min(1, length / _MIN_PARAGRAPH_CHARS)
        + length / _CHARS_PER_POINT
        + sum(map(block.text.count, _COMMAS))
    )
    ancestor = block.box.box if block.box.tag in PARAGRAPH_TAGS else block.box
    for weight in _ANCESTOR_WEIGHTS:
        if ancestor is None:
            break
        raw_scores[ancestor] += weight * block_score
        ancestor = ancestor.box


def _select_article_containers(
    top_candidate: Element, scores: dict, link_densities: dict, char_counts: Counter
) -> set[Element]:
    """Return the `article` enclosing the top candidate if there is one, else the candidate and qualifying siblings."""
    ancestor = top_candidate
    while ancestor is not None and ancestor.tag != "article":
        ancestor = ancestor.box
    if ancestor is not None:
        return {ancestor}
    min_sibling_score = _SIBLING_SCORE_RATIO * scores[top_candidate]
    while (
        top_candidate.box is not None
        and char_counts[top_candidate.box] == char_counts[top_candidate]
    ):
        top_candidate = top_candidate.box

    def should_include(sibling: Element) -> bool:
        if sibling.tag in PARAGRAPH_TAGS or sibling.tag in (
            "blockquote",
            "ul",
            "ol",
            "dl",
            "figure",
        ):
            return (
                top_candidate.tag != "main"
                and link_densities[sibling] < _PROSE_LINK_DENSITY
            )
        is_same_kind = (sibling.tag, sibling.names) == (
            top_candidate.tag,
            top_candidate.names,
        ) and (top_candidate.names or top_candidate.tag == "section")
        return (
            scores.get(sibling, 0) >= min_sibling_score
            or bool(is_same_kind)
            and link_densities[sibling] < _PROSE_LINK_DENSITY
        )

    return {top_candidate} | {
        element
        for element in link_densities
        if element.box is top_candidate.box and should_include(element)
    }
