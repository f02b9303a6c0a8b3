r"""Formatting conversations as training windows that fit a token budget.

A turn is written as ``<turn>ROLE<text>TEXT</turn>`` and a line break. Where a role or text contains one of these
three markers, a backslash goes after its ``<`` (so ``</turn>`` becomes ``<\/turn>``, and that in turn
``<\\/turn>``). All other text stays as it is, and ``unescape`` restores the original.

Prefix sums of the turns' tokens choose the windows. A window holds whole turns: the conversation's opening system
turn, then as many of the preceding turns as the history allowance takes, then new turns while they fit. The loss
mask covers the texts of new assistant turns only, so each is learned exactly once.

A long conversation is windowed in sections of a fixed number of tokens, so none is ever gathered in one task. Only
built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.expressions import let, quotient
from quotemart.operators.latest import nulls_last
from quotemart.operators.ordering import preceding_max, preceding_sum

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:turn|text|/turn)>)"
_MARKER_TOKENS = 3
_BUDGETS_PER_SECTION = 32


def escape(text: Column) -> Column:
    """The text with no marker of the template left in it."""
    return F.regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<")


def estimated_tokens(text: Column) -> Column:
    """A count that needs no vocabulary: a token for up to four letters or digits, or for any other visible sign."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def build_chat_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Turn rows ``(conv_id, turn, role, text)`` into one row per window.

    A window has ``conv_id``, ``first_token`` (where its new turns begin in the conversation, which orders the
    windows), ``text``, ``n_tokens``, ``repeated_turns`` (how many of its leading turns an earlier window had) and
    ``loss_spans`` (``start`` and ``end`` in code points from 0, the end excluded).

    No turn is cut: one that does not fit beside the system turn gets a window of its own, marked ``over_budget``.
    A null role or text counts as empty. Turns go by ``turn``, nulls last, then by role and text; repeated rows are
    repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError(
            f"history must be from 0 to under the budget of {budget}, not {history}"
        )
    section_tokens = _BUDGETS_PER_SECTION * budget
    start = F.col("turn.start")
    # The last turns of a section also serve as history to the next.
    sections = F.sequence(
        quotient(start, section_tokens), quotient(start + history, section_tokens)
    )
    gathered = (
        _render_turns_with_offsets(turns, count_tokens)
        .withColumn("section", F.explode(sections))
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("system").alias("system"),
        )
    )
    windows = _build_section_windows(
        F.col("turns"),
        F.col("system"),
        F.col("section") * section_tokens,
        budget,
        history,
    )
    held = F.col("held")
    first_token = F.col("first_token")
    n_tokens = F.aggregate(
        held, F.lit(0).cast("bigint"), lambda total, turn: total + turn.end - turn.start
    )
    return gathered.select("conv_id", F.inline(windows)).select(
        "conv_id",
        "first_token",
        F.array_join(held.rendered, "").alias("text"),
        n_tokens.alias("n_tokens"),
        F.size(F.filter(held, lambda turn: turn.start < first_token)).alias(
            "repeated_turns"
        ),
        _compute_loss_spans(held, first_token).alias("loss_spans"),
        (n_tokens > budget).alias("over_budget"),
    )


def parse_chat_windows(windows: DataFrame) -> DataFrame:
    """Add to each window its ``new_turns`` (role and text) and its ``targets``, as parsed from its text and mask."""
    text = F.col("text")

    def parsed(turn: Column) -> Column:
        role, content = (F.substring_index(turn, TEXT_START, side) for side in (1, -1))
        role = F.substring_index(role, TURN_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    new_turns = F.filter(
        F.split(text, TURN_END),
        lambda turn, place: (place >= F.col("repeated_turns")) & (turn != ""),
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(text.substr(span.start + 1, span.end - span.start)),
    )
    return windows.withColumns(
        {"new_turns": F.transform(new_turns, parsed), "targets": targets}
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its windows say, to audit them against the source.

    ``turns_sha256`` covers role, line break, text and line break of each turn, and ``loss_sha256`` all text under the
    mask. SHA-256 cannot be merged from parts, so unlike the formatting this holds a whole conversation in one row.
    """
    transcript = F.transform(
        "new_turns",
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    parts = parse_chat_windows(windows).select(
        "conv_id",
        "first_token",
        F.array_join(transcript, "").alias("transcript"),
        F.array_join("targets", "").alias("learned"),
        F.size("new_turns").alias("n_turns"),
        F.length("text").alias("chars"),
    )

    def digest(name: str) -> Column:
        return F.sha2(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("first_token", name)))[name], ""
            ),
            256,
        )

    return parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        digest("transcript").alias("turns_sha256"),
        F.sum(F.length("learned")).alias("loss_chars"),
        digest("learned").alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _render_turns_with_offsets(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each ``turn`` rendered, with the tokens it spans in its conversation, beside the opening ``system`` turn."""
    role = escape(F.col("role"))
    text = escape(F.col("text"))
    start = F.col("start")
    rows = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    rows = rows.withColumn(
        "tokens",
        (count_tokens(role) + count_tokens(text) + _MARKER_TOKENS).cast("bigint"),
    )
    rows = preceding_sum(
        rows,
        ["conv_id"],
        [*nulls_last("turn"), "role", "text"],
        F.col("tokens"),
        "start",
    )
    turn = F.struct(
        start,
        (start + F.col("tokens")).alias("end"),
        F.concat(
            F.lit(TURN_START), role, F.lit(TEXT_START), text, F.lit(TURN_END)
        ).alias("rendered"),
        F.when(F.col("role") == "assistant", F.length(text))
        .otherwise(0)
        .alias("target_chars"),
    )
    opens = (start == 0) & (F.col("role") == "system")
    rows = rows.select("conv_id", "start", turn.alias("turn"), opens.alias("opens"))
    opening_turn = F.when(F.col("opens"), F.col("turn"))
    rows = preceding_max(rows, ["conv_id"], ["start"], opening_turn, "system")
    return rows.select(
        "conv_id", "turn", F.coalesce("system", opening_turn).alias("system")
    )


def _build_section_windows(
    turns: Column, system: Column, section_start: Column, budget: int, history: int
) -> Column:
    """The windows of one section, each as its ``first_token`` and the turns ``held``."""
    system_end = F.zeroifnull(system.end)
    room = budget - system_end

    def extend(spans: Column, turn: Column) -> Column:
        earliest = F.least(
            F.greatest(turn.start - history, turn.end - room), turn.start
        )
        context = F.greatest(
            F.filter(turns, lambda earlier: earlier.start >= earliest)[0].start,
            system_end,
        )
        opened = F.array_append(
            spans, F.struct(context.alias("context"), turn.start.alias("first_token"))
        )
        return F.when(
            turn.end - F.try_element_at(spans, F.lit(-1)).context <= room, spans
        ).otherwise(opened)

    def filled(span: Column, following: Column) -> Column:
        end = F.coalesce(following.first_token, F.element_at(turns, -1).end)
        body = F.filter(
            turns, lambda turn: (turn.start >= span.context) & (turn.start < end)
        )
        held = F.array_compact(F.array_prepend(body, system))
        return F.struct(span.first_token.alias("first_token"), held.alias("held"))

    new_turns = F.filter(turns, lambda turn: turn.start >= section_start)
    no_spans = F.array().cast("array<struct<context: bigint, first_token: bigint>>")
    return let(
        F.aggregate(new_turns, no_spans, extend),
        lambda spans: F.transform(
            spans, lambda span, place: filled(span, F.get(spans, place + 1))
        ),
    )


def _compute_loss_spans(held: Column, first_token: Column) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        chars = state.chars + F.length(turn.rendered)
        text_end = chars - len(TURN_END)
        span = F.struct(
            (text_end - turn.target_chars).alias("start"), text_end.alias("end")
        )
        is_target = (turn.start >= first_token) & (turn.target_chars > 0)
        spans = F.when(is_target, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return F.struct(chars.alias("chars"), spans.alias("spans"))

    nothing = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(held, nothing, advance).spans
