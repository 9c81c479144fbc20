"""Format conversations as length-limited training windows with a loss mask on assistant turns.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Text is escaped to prevent special token injection: a backslash is inserted wherever ``<`` and ``|``
are separated by zero or more backslashes. Roles are URL-encoded. Uses only built-in Spark
functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.documents import plain_id, non_null_id, text_or_empty
from starcast.llm.stored import store
from starcast.operators.ranking import running_totals
from starcast.sources.scratch import materialize, materialize_all

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Template overhead per turn: two special tokens, the role and two newlines.
TEMPLATE_TOKENS = 5

_TURN_SORT_COLUMNS = ["no_turn", "turn", "role", "text_md5"]
_SECTION_KEY = ["conv_id", "section"]

# A state is a section plus the offset of a window that may still be open when the section starts.
_STATE_KEY = [*_SECTION_KEY, "open"]


def most_tokens(text: Column) -> Column:
    """Count one token per byte, an upper bound for any byte-level tokenizer."""
    return F.octet_length(text)


def estimated_tokens(text: Column) -> Column:
    """Estimate one token per three bytes. Suits prose, but badly undercounts hex or Chinese."""
    return F.ceil(F.octet_length(text) / 3)


def format_conversations(
    conversations: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] | str = most_tokens,
    section_budgets: int = 16,
) -> DataFrame:
    """Split ``(conv_id, turn, role, text)`` rows into windows of at most ``budget`` tokens.

    Each turn appears as a new turn in exactly one window. Later windows repeat, as context, the
    leading system turn (if any) and up to ``history`` tokens of complete preceding turns.
    Returns ``conv_id``, ``start_token`` (the token offset of the first new turn), ``text``,
    ``n_tokens``, ``n_repeated`` (the number of leading context turns) and ``loss_spans``: the
    zero-based ``start`` and ``length``, in code points, of each new assistant text.

    ``count_tokens`` is either a function applied to the escaped text or the name of a token count
    column. The default is an upper bound, so actual token counts stay within the budget. Very long
    conversations are partitioned into sections of ``section_budgets * budget`` tokens for
    parallelism, which does not affect the output.

    Turns are never split: an oversized turn gets its own window with ``n_tokens`` above the budget.
    Null texts and roles are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, and ties are broken by role and then by the MD5 of
    the text. Duplicate rows are kept as separate turns. Empty input produces no windows.
    """
    if not 0 <= history < budget or section_budgets < 1:
        raise ValueError(
            "the history must be shorter than the budget, and a section no shorter"
        )
    body = F.regexp_replace(text_or_empty(conversations), r"<(?=\\*+\|)", r"<\\")
    token_count = (
        conversations[count_tokens]
        if isinstance(count_tokens, str)
        else count_tokens(body)
    )
    turns = conversations.select(
        non_null_id(conversations, "conv_id").alias("conv_id"),
        conversations["turn"].isNull().alias("no_turn"),
        conversations["turn"].alias("turn"),
        F.coalesce(conversations["role"].cast("string"), F.lit("")).alias("role"),
        F.md5(text_or_empty(conversations)).alias("text_md5"),
        body.alias("body"),
        (
            F.coalesce(token_count, most_tokens(body)).cast("long") + TEMPLATE_TOKENS
        ).alias("tokens"),
    )
    sections = _gathered(
        _assign_sections(turns, section_budgets * budget, budget, history)
    )
    return _render_windows(
        _compute_window_spans(sections, budget, history), budget, history
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window back into an array of the original ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        role, body = (F.split(turn, "\n", 2)[i] for i in range(2))
        return F.struct(F.url_decode(role).alias("role"), _unescape(body).alias("text"))

    pattern = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"
    return F.transform(F.regexp_extract_all(text, F.lit(pattern)), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped, concatenated text of a window's loss spans."""
    targets = F.transform(
        loss_spans,
        lambda span: _unescape(F.substring(text, span["start"] + 1, span["length"])),
    )
    return F.array_join(targets, "")


def audit_windows(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows and compute checksums for validation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text and newline for
    each turn), ``loss_chars`` and ``loss_sha256`` of the text in the loss spans,
    ``formatted_chars`` and ``n_windows``. Partial SHA-256 digests cannot be merged, so unlike
    formatting, this requires each conversation to fit in a single task.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_windows = windows.withColumn("turns", new_turns).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.length("text").alias("n_chars"),
        F.struct(
            "start_token",
            F.array_join(lines, "").alias("said"),
            extract_loss_text(F.col("text"), F.col("loss_spans")).alias("masked"),
        ).alias("part"),
    )
    conversations = parsed_windows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
        F.sort_array(F.collect_list("part")).alias("parts"),
    )
    transcript, loss_text = (
        F.array_join(f"parts.{name}", "") for name in ("said", "masked")
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _unescape(body: Column) -> Column:
    return F.regexp_replace(body, r"<\\(?=\\*+\|)", "<")


def _starts_new_window(
    start: Column, end: Column, window_start: Column, budget: int, history: int
) -> Column:
    """Check whether a turn overflows the current window. All offsets are token prefix sums."""
    system_tokens = F.col("system")
    return (
        F.least(window_start, system_tokens + history) + end - window_start > budget
    ) & (start > system_tokens)


def _assign_sections(
    turns: DataFrame, section_size: int, budget: int, history: int
) -> DataFrame:
    """Partition turns into sections, replicating the context for each later section's first window.

    A section contains the windows that start within its ``section_size`` tokens, wherever they end.
    ``offset`` is the number of preceding tokens in the conversation, or null if the conversation
    fits in a single section.
    """
    totals = turns.groupBy("conv_id").agg(F.sum("tokens").alias("total"))
    long_conv_ids = store(
        totals.filter(F.col("total") > section_size).select("conv_id"),
        "long-conversations",
    )
    single_section_columns = {
        "offset": F.lit(None).cast("long"),
        "section": F.lit(0),
        "is_copy": F.lit(False),
    }
    if not long_conv_ids.n_rows:
        return turns.withColumns(single_section_columns)

    sectioned_turns = long_conv_ids.look_up(turns, "conv_id", "left_semi")
    sectioned_turns = running_totals(
        sectioned_turns, ["conv_id"], _TURN_SORT_COLUMNS, {"offset": F.col("tokens")}
    )
    sectioned_turns = sectioned_turns.withColumn(
        "offset", F.col("offset") - F.col("tokens")
    )
    sectioned_turns = materialize(
        sectioned_turns.withColumn("section", F.floor(F.col("offset") / section_size)),
        "sections",
    )

    is_system = (F.col("offset") == 0) & (F.col("role") == "system")
    system_turns = sectioned_turns.filter(is_system).drop("section")
    boundaries = _compute_section_boundaries(
        sectioned_turns, system_turns, section_size, budget, history
    )
    later_sections = boundaries.filter(F.col("border") > 0).select(
        *_SECTION_KEY, "border"
    )
    history_turns = (
        sectioned_turns.filter(~is_system)
        .withColumn("section", F.explode(F.array("section", F.col("section") + 1)))
        .join(later_sections, _SECTION_KEY)
        .filter(F.col("offset").between(F.col("border") - history, F.col("border") - 1))
    )
    context_turns = (
        system_turns.join(later_sections, "conv_id")
        .unionByName(history_turns)
        .drop("border")
    )
    section_offset = F.when(
        F.col("offset") >= F.col("border"), F.col("border")
    ).otherwise(F.col("open"))
    sectioned_turns = (
        sectioned_turns.join(boundaries, _SECTION_KEY)
        .withColumn("section", F.floor(section_offset / section_size))
        .select(sectioned_turns.columns)
    )
    return (
        long_conv_ids.look_up(turns, "conv_id", "left_anti")
        .withColumns(single_section_columns)
        .unionByName(sectioned_turns.withColumn("is_copy", F.lit(False)))
        .unionByName(context_turns.withColumn("is_copy", F.lit(True)))
    )


def _compute_section_boundaries(
    sectioned_turns: DataFrame,
    system_turns: DataFrame,
    section_size: int,
    budget: int,
    history: int,
) -> DataFrame:
    """Find each section's carried-over window (``open``) and first new window (``border``).

    Both are token offsets. Each section is scanned once for every window that could still be open
    at its start, with 0 representing any window that is already full. The resulting state
    transitions are then chained by pointer doubling.
    """
    offset = F.col("offset")
    section = F.col("section")
    tail_start = (section + 1) * section_size - budget
    turn = F.struct(offset.alias("start"), (offset + F.col("tokens")).alias("end"))
    sections = sectioned_turns.groupBy(_SECTION_KEY).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.collect_list(F.when(offset >= tail_start, offset)).alias("tail"),
    )
    previous_tails = sections.select("conv_id", (section + 1).alias("section"), "tail")
    sections = sections.drop("tail").join(previous_tails, _SECTION_KEY, "left")
    system_lengths = store(
        system_turns.select("conv_id", F.col("tokens").alias("system")), "system-turns"
    )
    zero = F.lit(0).cast("long")
    sections = system_lengths.look_up(sections, "conv_id").fillna(0, "system")
    candidate_starts = F.explode(
        F.array_union(F.coalesce("tail", F.array()), F.array(zero))
    )

    def advance_window(acc: Column, turn: Column) -> Column:
        is_new_window = _starts_new_window(
            turn["start"], turn["end"], acc["low"], budget, history
        )
        boundary = F.coalesce(acc["border"], turn["start"])
        updated_acc = F.struct(turn["start"].alias("low"), boundary.alias("border"))
        return F.when(is_new_window, updated_acc).otherwise(acc)

    initial_acc = F.struct(
        F.col("open").alias("low"), F.when(section == 0, zero).alias("border")
    )
    scan_result = F.aggregate("turns", initial_acc, advance_window).alias("walk")
    scans = sections.withColumn("open", candidate_starts).select(
        *_STATE_KEY, scan_result, "tail"
    )
    scans = scans.select(*_STATE_KEY, "walk.*", F.isnull("tail").alias("is_first"))
    scans = materialize(scans, "walks")

    carryover_start = F.when(F.col("low") >= tail_start, F.col("low")).otherwise(zero)
    next_state = F.struct(
        "conv_id", (section + 1).alias("section"), carryover_start.alias("open")
    )
    transitions = scans.select(
        F.struct(*_STATE_KEY).alias("state"), next_state.alias("later")
    )
    reachable_states = scans.filter("is_first").select(
        F.struct(*_STATE_KEY).alias("state")
    )
    while not transitions.isEmpty():
        reachable_states, transitions = materialize_all(
            reached=reachable_states.union(
                reachable_states.join(transitions, "state").select("later")
            ),
            jumps=transitions.toDF("state", "via")
            .join(transitions.toDF("via", "later"), "via")
            .drop("via"),
        )
    return scans.join(
        reachable_states.select("state.*"), _STATE_KEY, "left_semi"
    ).select(*_STATE_KEY, "border")


def _gathered(turns: DataFrame) -> DataFrame:
    """Aggregate to one row per section: ``turns`` with prefix sums, and the ``system`` token count."""
    window_spec = Window.partitionBy("conv_id", "section").orderBy(
        "offset", *_TURN_SORT_COLUMNS
    )
    end = F.sum("tokens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
    turns = turns.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("tokens")
    )
    turn = F.struct(
        "start",
        "end",
        F.coalesce("offset", "start").alias("offset"),
        "is_copy",
        (F.col("role") == "assistant").alias("is_target"),
        F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n")).alias("head"),
        "body",
    )
    is_system = (
        (F.col("start") == 0)
        & (F.zeroifnull("offset") == 0)
        & (F.col("role") == "system")
    )
    return turns.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum(F.when(is_system, F.col("tokens")).otherwise(0)).alias("system"),
    )


def _compute_window_spans(sections: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per window, with the prefix sums ``low`` and ``high`` bounding its new turns."""

    def append_window_start(window_starts: Column, turn: Column) -> Column:
        shift = turn["offset"] - turn["start"]
        window_start = F.try_element_at(window_starts, F.lit(-1)) + shift
        end = turn["end"] + shift
        is_new_window = window_start.isNull() | _starts_new_window(
            turn["offset"], end, window_start, budget, history
        )
        return F.when(
            is_new_window & ~turn["is_copy"],
            F.array_append(window_starts, turn["start"]),
        ).otherwise(window_starts)

    def to_spans(window_starts: Column) -> Column:
        total_tokens = F.element_at("turns", -1)["end"]
        return F.transform(
            window_starts,
            lambda start, i: F.struct(
                start.alias("low"),
                F.coalesce(F.get(window_starts, i + 1), total_tokens).alias("high"),
            ),
        )

    spans = F.aggregate(
        "turns", F.array().cast("array<long>"), append_window_start, to_spans
    )
    return sections.select("*", F.inline(spans))


def _render_windows(spans: DataFrame, budget: int, history: int) -> DataFrame:
    system_tokens = F.col("system")
    window_start = F.col("low")
    window_end = F.col("high")
    history_budget = F.greatest(
        F.lit(0),
        F.least(F.lit(history), budget - system_tokens - (window_end - window_start)),
    )
    window_turns = F.filter(
        "turns",
        lambda turn: (turn["end"] <= system_tokens)
        | turn["start"].between(window_start - history_budget, window_end - 1),
    )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["n_chars"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        updated_spans = F.array_append(acc["spans"], span)
        is_loss_target = turn["is_target"] & (turn["start"] >= window_start)
        return F.struct(
            (start + length + len(TURN_END)).alias("n_chars"),
            F.when(is_loss_target, updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_acc = F.struct(F.lit(0).alias("n_chars"), empty_spans.alias("spans"))
    n_repeated = F.size(F.filter("turns", lambda turn: turn["start"] < window_start))
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
    )
    return spans.withColumn("turns", window_turns).select(
        plain_id(F.col("conv_id")).alias("conv_id"),
        F.get("turns", n_repeated)["offset"].alias("start_token"),
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate(
            "turns",
            F.lit(0).cast("long"),
            lambda acc, turn: acc + turn["end"] - turn["start"],
        ).alias("n_tokens"),
        n_repeated.alias("n_repeated"),
        F.aggregate("turns", initial_acc, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )
