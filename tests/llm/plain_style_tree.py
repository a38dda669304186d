"""The style tree of one site as linked objects in memory, for comparison with the tables."""

import math
from collections import Counter, defaultdict

from spotgrid.llm.outline import Outline, Role
from spotgrid.llm.style_tree import ATTENUATION, BOILERPLATE_WEIGHT, PRIOR_PAGES


class MergedNode:
    """What the pages of a site have at one place: a style each, and the blocks if it is a leaf."""

    def __init__(self) -> None:
        self.children = defaultdict(MergedNode)
        self.styles = Counter()
        self.pages = []
        self.role = None

    def merge(self, outline: Outline, number: int, places: dict) -> None:
        places[number], self.role = self, outline.nodes[number].role
        children = outline.nodes[number].children or []
        style = [outline.nodes[child].style for child in children]
        self.styles[tuple(style)] += 1
        self.pages.append([block for block in outline.blocks if block.leaf == number])
        for at, child in enumerate(children):
            position = style[at], style[:at].count(style[at]), style.count(style[at])
            self.children[position, outline.nodes[child].role].merge(
                outline, child, places
            )

    def presentation(self) -> float:
        pages = len(self.pages)
        shares = [count / pages for count in self.styles.values()]
        return (
            1.0
            if pages == 1
            else -sum(share * math.log(share, pages) for share in shares)
        )

    def size(self) -> float:
        return sum(len(block.text) for page in self.pages for block in page) / len(
            self.pages
        )

    def occurrences(self) -> dict[str, list]:
        """For each text, its first block on every page that has it here."""
        found = defaultdict(list)
        for page in self.pages:
            for text, block in {block.text: block for block in reversed(page)}.items():
                found[text].append(block)
        return found

    def prose(self) -> float:
        found = self.occurrences()
        linked = (
            sum(block.linked for block in own) / len(own) for own in found.values()
        )
        return 1 - sum(linked) / sum(map(len, found))

    def log_pages(self, spread: Counter) -> float:
        texts = self.occurrences()
        return sum(len(text) * math.log(spread[text]) for text in texts) / sum(
            map(len, texts)
        )


def extract_main_texts(site: list[str], threshold: float = 0.35) -> list[str]:
    outlines = list(map(Outline, site))
    root = MergedNode()
    places = [{} for _ in site]
    for outline, own in zip(outlines, places):
        root.merge(outline, 0, own)
    spread = Counter(
        text for page in outlines for text in {block.text for block in page.blocks}
    )
    leaves = {node for own in places for node in own.values() if node.size()}
    content = compute_content_importance(leaves, spread, len(site))
    template = set()
    for leaf in leaves:
        pages = len(leaf.pages) + PRIOR_PAGES * math.exp(leaf.log_pages(spread))
        for text, blocks in leaf.occurrences().items():
            if 1 - len(blocks) / pages < threshold and not any(
                one.is_label for one in blocks
            ):
                template.add((leaf, text))
    texts = []
    for outline, own in zip(outlines, places):
        kept = select_content_nodes(outline, own, content, threshold)
        blocks = (
            one for one in outline.blocks if (own[one.leaf], one.text) not in template
        )
        texts.append("\n\n".join(block.text for block in blocks if block.leaf in kept))
    return texts


def compute_content_importance(leaves: set, spread: Counter, pages: int) -> dict:
    prose = [
        leaf for leaf in leaves if leaf.prose() > 0.5 and leaf.role != Role.FURNITURE
    ]
    most, importance = math.log(pages), {}
    least = min((leaf.log_pages(spread) for leaf in prose), default=most)
    for leaf in leaves:
        variety = 1.0
        if most - least > 1e-9:
            variety = min(1, (most - leaf.log_pages(spread)) / (most - least))
        if leaf.role == Role.ARTICLE:
            variety = ((pages - 1) * variety + PRIOR_PAGES) / (pages - 1 + PRIOR_PAGES)
        importance[leaf] = variety * leaf.prose()
    return importance


def select_content_nodes(
    outline: Outline, places: dict, content: dict, threshold: float
) -> set[int]:
    leaves = {
        number: node for number, node in sorted(places.items()) if node in content
    }
    varied = {node: content[node] * node.size() for node in leaves.values()}
    inside = sum(
        chars for node, chars in varied.items() if node.role in (None, Role.ARTICLE)
    )

    def weighed(number: int) -> tuple[float, float]:
        node = places[number]
        if number in leaves:
            beside = varied[node] / (varied[node] + inside) if inside else 1
            weight = {Role.FURNITURE: BOILERPLATE_WEIGHT, Role.BESIDE: beside}.get(
                node.role, 1
            )
            return content[node] * weight, node.size()
        children = outline.nodes[number].children
        below = [
            weighed(child) for child in children if places[child].role != Role.FURNITURE
        ]
        if not (size := sum(chars for _, chars in below)):
            return 0, 0
        leaning = ATTENUATION ** len(node.styles)
        of_children = sum(map(math.prod, below)) / size
        return (1 - leaning) * node.presentation() + leaning * of_children, size

    def branch(number: int) -> set[int]:
        below = set().union(*map(branch, outline.nodes[number].children or []))
        is_kept = number == 0 or main in below or weighed(number)[0] >= threshold
        return below | {number} if is_kept else set()

    important = [number for number in leaves if weighed(number)[0] >= threshold]
    main = max(important, key=lambda number: math.prod(weighed(number)), default=None)
    return branch(0)
