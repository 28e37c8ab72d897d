"""Split conversations into token-budgeted training windows using only DataFrame operations.

Prefix sums of token counts give each turn an offset within its conversation. Each window is filled
up to the budget, then trimmed to its last complete exchange. Offsets are bucketed into coarse
cells, and packing restarts in each cell so that no task has to scan an entire long conversation.

A conversation within the size limit is shuffled once and processed by a single task. An oversized
conversation is never collected into one task: its prefix sums are computed within sorted blocks of
roughly equal size, then across blocks. Both paths produce the same windows.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagebasket.llm.chat_template import closing, escape, opening, rough_token_count
from wagebasket.llm.expressions import let, prevent_inlining, span, text_or_empty, total
from wagebasket.llm.joins import lookup
from wagebasket.storage.scratch import stage

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
MARKER_TOKENS = 2
BUDGETS_PER_CELL = 16

# Maximum size of a conversation processed by a single task, including per-turn overhead.
MAX_GATHERED_BYTES = 4 * 2**20
TURN_OVERHEAD_BYTES = 64


def format_windows(
    conversations_df: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = rough_token_count,
) -> DataFrame:
    """Build windows of complete turns from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Every turn is new in exactly one window. Each window starts with repeated context: the
    conversation's leading system turn, and as many recent turns as fit within both ``history``
    tokens and the ``budget``. A conversation within the budget produces one window. A response
    shares a window with its prompt whenever both fit. The output columns are:

    * ``conv_id`` and ``first_turn``: the conversation and its first new turn's index, for ordering.
    * ``text`` and ``n_tokens``: the :mod:`wagebasket.llm.chat_template` text and its token count.
    * ``n_repeated``: the number of leading turns repeated from earlier windows.
    * ``loss_spans``: code point ranges of the new assistant texts, so each is a loss target once.
    * ``over_budget``: turns are never split, so one that can't fit gets its own oversized window.

    Null text and roles are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and then text, and duplicate rows count as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    return reduce(
        DataFrame.union,
        build_window_parts(conversations_df, budget, history, count_tokens),
    )


def build_window_parts(
    conversations_df: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = rough_token_count,
) -> list[DataFrame]:
    """Return the output of :func:`format_windows` as DataFrames with disjoint conversations.

    The first is partitioned by ``conv_id``, so grouping by that key needs no shuffle. The second
    holds conversations larger than :data:`MAX_GATHERED_BYTES` and is omitted if there are none.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "the budget must be positive, and the history must not be negative"
        )
    turns = conversations_df.select(
        "conv_id",
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        F.xxhash64("conv_id").alias("id_hash"),
    )
    token_count = (count_tokens(escape(F.col("text"))) + MARKER_TOKENS).cast("long")

    def build_windows(
        df: DataFrame, add_offsets: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        cells_df = _group_into_cells(
            add_offsets(df.withColumn("tokens", token_count)), budget, history
        )
        return _render_windows(_windows(cells_df), budget)

    oversized_df = stage(_find_oversized_conversations(turns))
    if oversized_df.isEmpty():
        return [build_windows(turns, _add_turn_offsets)]
    turns = lookup(turns, oversized_df, "id_hash", F.struct("turn", "text"), "left")
    return [
        build_windows(turns.filter(F.col("bytes").isNull()), _add_turn_offsets),
        build_windows(
            turns.filter(F.col("bytes").isNotNull()), _add_turn_offsets_by_block
        ),
    ]


def _find_oversized_conversations(turns: DataFrame) -> DataFrame:
    turn_bytes = (
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + TURN_OVERHEAD_BYTES
    )
    sizes_df = turns.groupBy("id_hash").agg(F.sum(turn_bytes).alias("bytes"))
    return sizes_df.filter(F.col("bytes") > MAX_GATHERED_BYTES)


def _render_windows(windows_df: DataFrame, budget: int) -> DataFrame:
    return windows_df.select(
        "conv_id",
        "first_turn",
        F.array_join(F.transform("turns", _format_turn), "").alias("text"),
        total(F.col("turns.tokens")).alias("n_tokens"),
        "n_repeated",
        _compute_loss_spans(F.col("turns"), F.col("first_turn")).alias("loss_spans"),
    ).withColumn("over_budget", F.col("n_tokens") > budget)


def _exclusive_running_sum(value: Column, window_spec: WindowSpec) -> Column:
    return (
        F.sum(value).over(window_spec.rowsBetween(Window.unboundedPreceding, 0)) - value
    )


def _add_turn_offsets(turns: DataFrame) -> DataFrame:
    """Add the turn index (``nth``), token offset (``before``) and leading ``system`` turn."""
    window_spec = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    system_turn = F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))
    return turns.select(
        "*",
        _exclusive_running_sum(F.lit(1), window_spec).alias("nth"),
        _exclusive_running_sum(F.col("tokens"), window_spec).alias("before"),
        F.first(system_turn)
        .over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
        .alias("system"),
    )


def _add_turn_offsets_by_block(turns: DataFrame) -> DataFrame:
    """Like :func:`_add_turn_offsets`, but a task needs only one block of a conversation.

    Blocks are range partitions on the full sort key, so tied or null turn numbers are split too.
    They are materialized because recomputing the plan may sample different partition boundaries.
    """
    partitioned_df = turns.repartitionByRange(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )
    turns = stage(partitioned_df.withColumn("block", F.spark_partition_id()))
    join_key = F.struct("conv_id", "block")
    sort_cols = F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    across_blocks = Window.partitionBy("conv_id").orderBy("block")
    system_text = F.when(F.col("role") == "system", F.col("text")).alias("text")
    first_turn = F.first("first").over(across_blocks)
    offsets_df = (
        turns.groupBy("conv_id", "block")
        .agg(
            F.count("*").alias("turns"),
            F.sum("tokens").alias("tokens"),
            F.min(F.struct(*sort_cols[:-1], system_text, "tokens")).alias("first"),
        )
        .select(
            join_key.alias("key"),
            _exclusive_running_sum(F.col("turns"), across_blocks).alias(
                "earlier_turns"
            ),
            _exclusive_running_sum(F.col("tokens"), across_blocks).alias(
                "earlier_tokens"
            ),
            F.when(first_turn["role"] == "system", first_turn).alias("system"),
        )
    )
    within_block = Window.partitionBy("key").orderBy(*sort_cols)
    offset_cols = {
        "nth": F.col("earlier_turns") + _exclusive_running_sum(F.lit(1), within_block),
        "before": F.col("earlier_tokens")
        + _exclusive_running_sum(F.col("tokens"), within_block),
    }
    return (
        turns.withColumn("key", join_key)
        .join(offsets_df, "key")
        .withColumns(offset_cols)
    )


def _group_into_cells(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Collect each cell's ``own`` turns and the ``earlier`` turns it may repeat as history.

    Responses are bucketed by start offset and all other turns by end offset, so a cell boundary
    never separates a prompt from its response. ``room`` is the budget remaining after the system
    turn, and ``reach`` is the history budget.
    """
    system_tokens = F.coalesce(F.col("system.tokens"), F.lit(0))
    remaining_budget = F.when(system_tokens < budget, budget - system_tokens).otherwise(
        budget
    )

    def get_cell_index(offset_sql: str) -> Column:
        return F.expr(
            f"greatest(({offset_sql}) DIV (room * {BUDGETS_PER_CELL} + 1), 0)"
        )

    turn = F.struct("nth", "start", "tokens", "role", "text")
    last_cell = F.greatest("home", get_cell_index("start + room"))
    return (
        turns.withColumns(
            {"start": F.col("before") - system_tokens, "room": remaining_budget}
        )
        .withColumn("reach", F.least(F.lit(history), F.expr("room DIV 2")))
        .withColumn(
            "home", get_cell_index("if(role = 'assistant', start, start + tokens)")
        )
        .withColumn("cell", F.explode(F.sequence("home", last_cell)))
        .filter((F.col("cell") == F.col("home")) | (F.col("tokens") <= F.col("reach")))
        .groupBy("conv_id", "cell", "room", "reach")
        .agg(
            F.sort_array(F.collect_list(F.when(F.expr("cell = home"), turn))).alias(
                "own"
            ),
            F.sort_array(F.collect_list(F.when(F.expr("cell > home"), turn))).alias(
                "earlier"
            ),
            F.first("system").alias("system"),
        )
        .filter(F.size("own") > 0)
    )


def _cuts(turns: Column, room: Column) -> Column:
    """Return the token offsets at which new windows start within a cell's ``turns``.

    When a turn doesn't fit, the next window starts at the beginning of its exchange, falling back
    to its prompt and then to the turn itself. An exchange ends with its last assistant response.
    """

    def make_state(*values: Column) -> Column:
        names = ("cuts", "opening", "previous", "answered")
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = turn["start"]
        is_response = turn["role"] == "assistant"
        exchange_start = F.when(acc["answered"] & ~is_response, start).otherwise(
            acc["opening"]
        )
        prompt_start = F.when(is_response & ~acc["answered"], acc["previous"])
        min_start = start + turn["tokens"] - room
        last_split = F.element_at(acc["cuts"], -1)
        split = (
            F.when(exchange_start >= min_start, exchange_start)
            .when(prompt_start >= min_start, prompt_start)
            .otherwise(start)
        )
        splits = F.when(
            (last_split < min_start) & (last_split < split),
            F.array_append(acc["cuts"], split),
        )
        return make_state(
            splits.otherwise(acc["cuts"]), exchange_start, start, is_response
        )

    offset = F.greatest(turns[0]["start"], F.lit(0))
    return F.aggregate(
        turns, make_state(F.array(offset), offset, offset, F.lit(True)), add_turn
    )["cuts"]


def _windows(cells_df: DataFrame) -> DataFrame:
    """Split each cell into windows at its :func:`_cuts`. The first includes any system turn."""

    def get_end_offset(turns: Column) -> Column:
        return F.element_at(turns, -1)["start"] + F.element_at(turns, -1)["tokens"]

    def split_turns(splits: Column) -> Column:
        def get_window_turns(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(splits, index + 1) - 1, F.lit(2**63 - 1))
            return F.filter(
                cell_turns,
                lambda turn: F.greatest(turn.start, F.lit(0)).between(start, end),
            )

        return F.transform(splits, get_window_turns)

    cell_turns, new_turns = F.col("own"), F.col("new")
    first_turn = new_turns[0]["nth"]
    min_start = F.greatest(
        new_turns[0]["start"] - F.col("reach"),
        get_end_offset(new_turns) - F.col("room"),
        F.lit(0),
    )
    candidates = F.concat("earlier", cell_turns)
    history_turns = F.filter(
        candidates,
        lambda turn: (turn["start"] >= min_start) & (turn["nth"] < first_turn),
    )
    system_turn = F.expr(
        "struct(0L AS nth, 0L AS start, system.tokens, system.role, system.text)"
    )
    repeat_system = F.col("system").isNotNull() & (first_turn > 0)
    context_turns = F.when(
        repeat_system, F.array_prepend(history_turns, system_turn)
    ).otherwise(history_turns)
    return (
        cells_df.withColumn(
            "new", F.explode(let(_cuts(cell_turns, F.col("room")), split_turns))
        )
        .withColumn("old", prevent_inlining(context_turns))
        .select(
            "conv_id",
            first_turn.alias("first_turn"),
            F.size("old").alias("n_repeated"),
            F.concat("old", new_turns).alias("turns"),
        )
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(opening(turn["role"]), escape(turn["text"]), closing(turn["role"]))


def _compute_loss_spans(turns: Column, first_new_index: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(opening(turn["role"]))
        is_target = (turn["role"] == "assistant") & (turn["nth"] >= first_new_index)

        def update_state(end: Column) -> Column:
            spans = F.when(is_target, F.array_append(acc["spans"], span(start, end)))
            return F.struct(
                (end + F.length(closing(turn["role"]))).alias("length"),
                spans.otherwise(acc["spans"]).alias("spans"),
            )

        return let(start + F.length(escape(turn["text"])), update_state)

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")), add_turn
    )["spans"]
