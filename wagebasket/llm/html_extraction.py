"""Extract the main text from web pages.

Each page is parsed into a sequence of leaf blocks. A linear-chain conditional random field (CRF)
labels each block as article or boilerplate from its ancestors, its text and its neighbours' labels.
The model has a few hundred weights and is serialized with the tasks, so extraction needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.batches import map_column
from wagebasket.llm.crf import LinearChainCRF, LabelledSequence, fit_crf
from wagebasket.llm.expressions import text_or_empty
from wagebasket.llm.html_blocks import Block, joined, parse_page
from wagebasket.llm.html_features import RELATIONS, extract_block_features
from wagebasket.llm.page_layouts import compose_page
from wagebasket.storage.scratch import cached

MAX_TRAINING_PAGES = 1200
MAX_TRAINING_BYTES = 64 * 2**20
SYNTHETIC_PAGE_COUNT = 1000

# Training processes all chains in one batch, so long pages are split into chains of at most this
# many blocks.
CHAIN_BLOCKS = 128


def extract_main_text(
    pages_df: DataFrame, model: LinearChainCRF, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` extracted from each row's full ``html``.

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed within each block. A ``br`` tag ends a block.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis. Rows are processed independently, so duplicate rows and null ids
    pass through. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: list[str]) -> Iterator[tuple]:
        for page in map(parse_page, html_batch):
            labels = model.decode(*extract_block_features(page))
            yield (joined(page.blocks, labels),)

    return map_column(
        pages_df, keep, text_or_empty("html"), extract_batch, "text string"
    )


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LinearChainCRF:
    """Train a model on pages with ``html`` and their ``main_text`` (one block per line).

    :func:`sample_pages` limits the training set to ``max_pages`` and a total of ``max_bytes``. Null
    text is treated as empty. Raises an error if there are no blocks to train on.
    """

    def featurize_batch(pairs: list[list[str]]) -> Iterator[LabelledSequence]:
        for html, main_text in pairs:
            page = parse_page(html)
            yield LabelledSequence(
                *extract_block_features(page),
                _label_blocks(page.blocks, main_text.split("\n"))
            )

    pair_col = F.array(text_or_empty("html"), text_or_empty("main_text"))
    schema = (
        "features array<array<string>>, relations array<int>, labels array<boolean>"
    )
    sample_df = sample_pages(
        labelled_df.select("html", "main_text"), max_pages, max_bytes
    )
    n_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    features_df = map_column(
        sample_df.repartition(n_partitions),
        [F.xxhash64(pair_col)],
        pair_col,
        featurize_batch,
        schema,
    )
    chains = [
        LabelledSequence(*(values[start : start + CHAIN_BLOCKS] for values in row[1:]))
        for row in sorted(features_df.collect(), key=lambda row: row[0])
        for start in range(0, len(row.labels), CHAIN_BLOCKS)
    ]
    return fit_crf(chains, len(RELATIONS))


def train_weakly_supervised(
    pages_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LinearChainCRF:
    """Train a model on synthetic pages and a sample of ``pages_df`` labelled from its markup."""
    sample_df = sample_pages(
        pages_df.select("html"),
        max(max_pages - SYNTHETIC_PAGE_COUNT, 0),
        max_bytes // 2,
    )
    with cached(
        generate_synthetic_pages(pages_df.sparkSession).union(
            label_by_markup(sample_df)
        )
    ) as labelled_df:
        return train_extractor(labelled_df, max_pages, max_bytes)


def sample_pages(pages_df: DataFrame, max_pages: int, max_bytes: int) -> DataFrame:
    """Sample by hash up to ``max_pages`` rows with distinct HTML totalling at most ``max_bytes``.

    Only hashes and sizes are compared. A page is too large only if it exceeds the remaining budget.
    """
    digest = F.xxhash64("html").alias("digest")
    selected_digests = []
    sizes_df = (
        pages_df.filter("html IS NOT NULL")
        .groupBy(digest)
        .agg(F.max(F.octet_length("html")))
    )
    for page_digest, size in sizes_df.orderBy("digest").take(max_pages):
        if size <= max_bytes:
            selected_digests.append(page_digest)
            max_bytes -= size
    sample_df = (
        pages_df.filter(digest.isin(selected_digests))
        .groupBy(digest)
        .agg(F.max(F.struct("*")).alias("row"))
    )
    return sample_df.select("row.*")


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = SYNTHETIC_PAGE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate ``html`` and ``main_text`` rows using :mod:`wagebasket.llm.page_layouts`."""
    seeds_df = spark.range(seed, seed + n_pages)
    schema = "html string, main_text string"
    return map_column(
        seeds_df, [], F.col("id"), lambda seeds: map(compose_page, seeds), schema
    )


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Return ``html`` and ``main_text`` for pages whose only ``article`` element has a headline.

    The main text is that element's text, excluding descendants marked with a non-content role.
    Pages with an ambiguously named element in the article are dropped.
    """

    def label_batch(html_batch: list[str]) -> Iterator[tuple]:
        for page in map(parse_page, html_batch):
            is_main = {None: False}
            for element in page.elements:
                inherits_main = is_main[element.parent] and element.naming.stated <= {
                    "content"
                }
                is_main[element] = element.tag == "article" or inherits_main
            text = joined(
                page.blocks, (is_main[block.element] for block in page.blocks)
            )
            is_unambiguous = not any(
                is_main[element] and element.naming.hints for element in page.elements
            )
            n_articles = sum(element.tag == "article" for element in page.elements)
            has_headline = any(
                is_main[element] and element.tag == "h1" for element in page.elements
            )
            yield (
                text if n_articles == 1 and has_headline and is_unambiguous else None,
            )

    labelled_df = map_column(
        pages_df, ["html"], text_or_empty("html"), label_batch, "main_text string"
    )
    return labelled_df.filter(F.col("main_text").isNotNull())


def _label_blocks(blocks: list[Block], main_lines: list[str]) -> list[bool]:
    """Flag the blocks that form ``main_lines``. Lines match in full or without inline blocks."""
    lines, main_line_set = [], set(main_lines)
    for block in blocks:
        if block.glue == "\n":
            lines.append([])
        lines[-1].append(block)
    masks = [
        [
            not block.element.is_inline or joined(line, repeat(True)) in main_line_set
            for block in line
        ]
        for line in lines
    ]
    alignment = SequenceMatcher(
        None, list(map(joined, lines, masks)), main_lines, autojunk=False
    )
    matched_indices = {
        start + k
        for start, _, size in alignment.get_matching_blocks()
        for k in range(size)
    }
    return [
        is_kept and i in matched_indices
        for i, mask in enumerate(masks)
        for is_kept in mask
    ]
