"""Turning messages that quote each other into reply-ordered chats without quotes. Only built-in functions are used.

Lines are quoted by ``>``, once per level, except in fenced code. Every paragraph and line is normalised and hashed, and
the quoted ones are joined to the message that wrote them. That tells what each message answers. The reply trees are
then put in depth-first order by ranking their Euler tours with pointer jumping, so no step holds a whole conversation
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coldshelf.functions.sql_text import array_literal, literal, named
from coldshelf.joins import union_all
from coldshelf.llm.frames import checkpoint_to_scratch
from coldshelf.operators.ordering import with_running_total

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
"""A format for one message, with places for its role and its text."""

LINK_TYPES = ("quote", "nested_quote", "turn")
"""How a message's parent is known, from the best evidence to the worst."""

# A line such as "On Monday, Kim wrote:", in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?i)(?:\bwrote|\bwrites|\bschrieb\b.{0,80}|\ba écrit|\bescribió) ?:\s*$"
)
_FENCE_SPLIT_PATTERN = r"\n(?= {0,3}(?:`{3,}[^`\n]*+(?:\n|\z)|~{3}))"


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with a ``key`` and their ``lines``. An attribution that announces a deeper quote counts as blank."""
    marker = r"regexp_extract(line, r'^(?:[ \t]*+>)++', 0)"
    # Cut before each fence, every second stretch is code. The line feed in front gives one line too many.
    stretches = rf"split('\n' || regexp_replace(coalesce(text, ''), r'\r\n?', '\n'), {literal(_FENCE_SPLIT_PATTERN)})"
    split = rf"""filter(flatten(transform({stretches}, (stretch, number) -> transform(split(stretch, '\n'), line -> (
        IF(number % 2 = 1, 0, regexp_count({marker}, '>')) AS depth,
        IF(number % 2 = 1, line, substring(line, length({marker}) + 1)) AS content,
        line NOT RLIKE r'[^\s>]' AS blank)))), (line, i) -> i > 0)"""
    announces = "get(lines, i + IF(get(lines, i + 1).blank, 2, 1)).depth > line.depth"
    is_attribution = (
        f"{announces} AND line.content RLIKE {literal(_ATTRIBUTION_PATTERN)}"
    )
    marked = f"IF({is_attribution}, (line.depth + 1 AS depth, '' AS content, true AS blank), line)"
    key = "unhex(md5(to_json((conv_id, turn, role, text)))) AS key"
    return messages.selectExpr(
        key, "conv_id", "turn", "role", f"{split} AS lines"
    ).withColumn("lines", expr(f"transform(lines, (line, i) -> {marked})"))


def _hash_passages(parsed: DataFrame) -> DataFrame:
    """Replace ``lines`` by the message's own ``text`` and the hashes of its ``passages``, quoted or not.

    These are its paragraphs, which survive rewrapping, and their lines, which survive trimming. A paragraph of one line
    is both, so it is hashed once and weighs double.
    """
    is_border = "i IN (0, size(lines)) OR lines[i].blank OR lines[i - 1].blank OR lines[i].depth != lines[i - 1].depth"
    runs = "transform(slice(borders, 2, size(borders)), (stop, i) -> slice(lines, borders[i] + 1, stop - borders[i]))"
    letters = r"regexp_replace(lower(line.content), r'[\s\p{Punct}\xA0]+', '')"
    normalised = (
        f"line -> (line.depth AS depth, line.content AS content, {letters} AS letters)"
    )
    paragraphs = f"transform(filter({runs}, run -> NOT run[0].blank), run -> transform(run, {normalised}))"

    def passage(depth: str, letters: str, content: str, times: str) -> str:
        # Without any letters or digits, the punctuation is all there is to go by.
        text = f"coalesce(nullif({letters}, ''), trim({content}))"
        return f"({depth} AS depth, unhex(md5(scope || {text})) AS digest, {times} * length({text}) AS weight)"

    joined = "array_join(run.letters, '')", "array_join(run.content, ' ')"
    whole = passage("run[0].depth", *joined, times="IF(size(run) = 1, 2, 1)")
    line = passage("line.depth", "line.letters", "line.content", times="1")
    passages = f"run -> concat(array({whole}), transform(IF(size(run) = 1, array(), run), line -> {line}))"
    own_lines = r"array_join(filter(lines, line -> line.depth = 0).content, '\n')"
    borders = f"filter(sequence(0, size(lines)), i -> {is_border}) AS borders"
    return parsed.selectExpr(
        "*", borders, "to_json(struct(conv_id)) AS scope"
    ).selectExpr(
        "* EXCEPT (lines, borders, scope)",
        rf"btrim({own_lines}, '\n') AS text",
        f"flatten(transform({paragraphs}, {passages})) AS passages",
    )


def _assign_message_ids(digested: DataFrame) -> DataFrame:
    """The distinct messages with an ``id`` that counts through the conversations and their turns."""
    keys = digested.selectExpr(
        "key", "conv_id", "turn", "turn IS NULL AS unplaced", "0 AS everything"
    ).distinct()
    counted = with_running_total(
        keys, "everything", ["conv_id", "unplaced", "turn", "key"], "1"
    )
    return checkpoint_to_scratch(
        counted.selectExpr("key", "conv_id", "turn", "before AS id"), "messages"
    )


def _parents(passages: DataFrame, numbered: DataFrame) -> DataFrame:
    """The ``parent`` of every message but the first of its conversation. It is always earlier, so there is no cycle."""
    written = passages.filter("depth = 0")
    originals = written.groupBy("digest").agg(*named(first="min(id)"))
    authors = written.selectExpr("digest", "id AS in_line", "id AS author").distinct()
    sources = (
        passages.filter("depth > 0")
        .selectExpr("*", "id - depth AS in_line")
        .join(originals, "digest")
        .join(authors, ["digest", "in_line"], "left")
        .selectExpr("id", "depth", "weight", "coalesce(author, first) AS source")
        .filter("source < id")
        .groupBy("id", "depth", "source")
        .agg(*named(weight="sum(weight)"))
        .groupBy("id", "depth")
        .agg(*named(source="max((weight, source)).source"))
        .selectExpr("*", "lag(source) OVER (PARTITION BY id ORDER BY depth) AS quoter")
    )
    followers = numbered.selectExpr("id + 1 AS next_id", "conv_id AS previous_conv")
    evidence = [
        sources.filter("quoter IS NULL").selectExpr(
            "id", "source AS parent", "0 AS link"
        ),
        sources.filter("source < quoter").selectExpr(
            "quoter AS id", "source AS parent", "1 AS link"
        ),
        numbered.join(
            followers, expr("id = next_id AND conv_id <=> previous_conv")
        ).selectExpr("id", "id - 1 AS parent", "2 AS link"),
    ]
    return (
        union_all(evidence)
        .groupBy("id")
        .agg(*named(parent="max((-link, parent)).parent", link="min(link)"))
    )


def _build_euler_tours(tree: DataFrame) -> DataFrame:
    """The steps into (``2 * id``) and out of (``2 * id + 1``) each message, pointing ``back`` to the one before."""
    children = with_running_total(
        tree.filter("parent IS NOT NULL").select("id", "parent"), "parent", ["id"], "1"
    )
    elders = children.join(
        children.selectExpr("parent", "before + 1 AS before", "id AS elder"),
        ["parent", "before"],
    )
    youngest = (
        tree.groupBy("parent")
        .agg(*named(youngest="max(id)"))
        .withColumnRenamed("parent", "id")
    )
    steps = """stack(2,
        2 * id, coalesce(2 * elder + 1, 2 * parent), 1L, 1L,
        2 * id + 1, coalesce(2 * youngest + 1, 2 * id), 0L, -1L) AS (step, back, entered, depth)"""
    return (
        tree.join(elders.select("id", "elder"), "id", "left")
        .join(youngest, "id", "left")
        .selectExpr(steps)
    )


def _compute_depth_first_order(tree: DataFrame) -> DataFrame:
    """Each message's ``position`` and ``depth``. Every pass doubles how far back the steps have summed."""
    pending = checkpoint_to_scratch(_build_euler_tours(tree), "tour")
    finished = []
    while pending.filter("back IS NOT NULL AND step % 2 = 0").count():
        behind = union_all([pending, *finished]).toDF(
            "back", "further", "more_entered", "more_depth"
        )
        finished.append(pending.filter("back IS NULL"))
        sums = "entered + more_entered AS entered", "depth + more_depth AS depth"
        pending = checkpoint_to_scratch(
            pending.join(behind, "back").selectExpr("step", "further AS back", *sums),
            "tour",
        )
    entries = union_all([pending, *finished]).filter("step % 2 = 0")
    return entries.selectExpr(
        "step DIV 2 AS id", "entered - 1 AS position", "depth - 1 AS depth"
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message of ``conv_id``, ``turn``, ``role`` and ``text``, with the quotes taken out of the text.

    ``reply_to`` is the turn that it answers and ``link`` the evidence for that: its own outermost ``quote`` whose
    author is found, else a ``nested_quote`` of it in a later message, else just the previous ``turn``. Where a quote
    has several authors, the one with most of it wins, then the latest. ``position`` counts from 0 in reply order, in
    which answers follow their message, earliest first, and ``depth`` is the distance from the first message.

    A passage that was written more than once is taken to come from the message as many turns back as it is levels deep,
    if that one has it, and else from the first.

    Repeated rows count once. Different messages with one turn are ordered by a hash, and null turns come last. Null
    ``conv_id`` is one conversation, a null text is empty, and other columns are ignored. Quotes of unknown origin are
    removed too.
    """
    digested = checkpoint_to_scratch(
        _hash_passages(
            _parse_messages(messages.select("conv_id", "turn", "role", "text"))
        ),
        "digested",
    )
    numbered = _assign_message_ids(digested)
    passages = (
        digested.groupBy("key")
        .agg(*named(passages="first(passages)"))
        .join(numbered, "key")
    )
    passages = checkpoint_to_scratch(
        passages.selectExpr("id", "inline(passages)"), "passages"
    )
    parents = _parents(passages, numbered).join(
        numbered.selectExpr("id AS parent", "turn AS reply_to"), "parent"
    )
    tree = checkpoint_to_scratch(numbered.join(parents, "id", "left"), "replies")

    # Grouping by the key alone thins out repeats before the shuffle, and the join then needs no other.
    bodies = digested.groupBy("key").agg(*named(role="first(role)", text="first(text)"))
    link = f"{array_literal(LINK_TYPES)}[link] AS link"
    linked = tree.join(_compute_depth_first_order(tree), "id").join(bodies, "key")
    return linked.selectExpr(
        "conv_id", "position", "depth", "turn", "reply_to", link, "role", "text"
    )


def format_chats(
    linked: DataFrame, template: str = CHATML_TEMPLATE, part_messages: int = 1000
) -> DataFrame:
    """Gather the rows of ``link_replies`` into ``messages`` in reply order, and render them as one ``text``.

    A longer conversation is continued in rows with ``part`` 1, 2 and so on, so that rows stay bounded and nothing is
    cut off. A null role is rendered as ``unknown``. ``n_quoting`` counts the messages linked by their own quote.
    """
    rendered = f"message -> format_string({literal(template)}, coalesce(message.role, 'unknown'), message.text)"
    return (
        linked.groupBy("conv_id", expr(f"position DIV {part_messages}").alias("part"))
        .agg(
            *named(
                n_messages="count(*)",
                n_quoting="count_if(link = 'quote')",
                messages="sort_array(collect_list((position, turn, reply_to, role, text)))",
            )
        )
        .selectExpr("*", f"array_join(transform(messages, {rendered}), '') AS text")
    )
