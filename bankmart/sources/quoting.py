"""Parse physical CSV lines into records and fields, with exact results for any number of tasks per file.

Spark's CSV reader either ends a record at every line break or reads a whole file in one task. It also accepts
text after a closing quote, and cannot distinguish a quoted carriage return from one in a line ending.

Lines and records share these columns: `delivery_no`, `file`, `split` (the input split they start in), `row`
(monotonically increasing within the split) and `text` (without the trailing line feed).
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankmart.functions.parsing import matches_fully
from bankmart.sources.scratch import Scratch

# The key includes `delivery_no` because a modified file is redelivered under the same name.
_FILE_KEY = ("delivery_no", "file")

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'{_OPEN_FIELD}"'
_FIELD = rf'(?:{_CLOSED_FIELD}|[^",][^,]*+|)'
_PRECEDING_FIELDS = rf"(?:{_FIELD},)*+"


def is_complete_record(text: Column) -> Column:
    """Return whether every quoted field is closed and followed by a comma or the end of the line."""
    return ~text.contains('"') | matches_fully(text, rf"{_PRECEDING_FIELDS}{_FIELD}\r?")


def split_fields(record: Column) -> Column:
    """Split a complete record into values. A trailing carriage return is outside quotes, so it is stripped."""
    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(rf",({_CLOSED_FIELD}|[^,]*+)")
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(text, ",")
    )


def join_continued_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Reassemble records whose quoted fields may span multiple lines. A malformed line ends its record.

    Parsing a line depends on whether it starts inside a quoted field. Each split is evaluated for both initial
    states, then the actual state is propagated through the file using one summary row per split.
    """
    text = F.col("text")
    starts_inside = F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    split_window = Window.partitionBy(*_FILE_KEY, "split").orderBy("row")
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("split")
    transitions = lines.withColumns(
        {
            "from_outside": text.contains('"') & _has_unclosed_quote(text),
            "from_inside": ~text.contains('"')
            | _has_unclosed_quote(F.concat(F.lit('"'), text)),
        }
    )
    line_states = scratch.materialize(
        _accumulate_quote_states(transitions, split_window)
    )
    split_end_states = line_states.groupBy(*_FILE_KEY, "split").agg(
        *(F.max_by(name, "row").alias(name) for name in ("from_outside", "from_inside"))
    )
    split_start_states = _accumulate_quote_states(split_end_states, file_window).select(
        *_FILE_KEY,
        "split",
        F.lag("from_outside", default=False).over(file_window).alias("enters_inside"),
    )
    resolved = line_states.join(split_start_states, [*_FILE_KEY, "split"]).withColumns(
        {
            "starts_inside": F.when(
                F.col("enters_inside"), F.col("was_inside")
            ).otherwise(F.col("was_outside")),
            "ends_inside": F.when(
                F.col("enters_inside"), F.col("from_inside")
            ).otherwise(F.col("from_outside")),
        }
    )

    # Concatenate each record's lines within a split first. At most two fragments per split then cross a boundary.
    record_start = F.when(~starts_inside, F.struct("split", "row"))
    fragments = _concatenate(
        resolved.filter(starts_inside | ends_inside),
        F.max(record_start).over(split_window),
        "split",
    )
    fragments = fragments.withColumn(
        "whole_in", F.when(~starts_inside & ~ends_inside, F.col("split"))
    )
    cross_split_window = Window.partitionBy(*_FILE_KEY, "whole_in").orderBy(
        "split", "row"
    )
    multiline_records = _concatenate(
        fragments, F.max(record_start).over(cross_split_window), "whole_in"
    )
    single_line_records = resolved.filter(~starts_inside & ~ends_inside)
    return scratch.materialize(
        single_line_records.select(lines.columns).union(
            multiline_records.select(lines.columns)
        )
    )


def _has_unclosed_quote(record_prefix: Column) -> Column:
    return matches_fully(record_prefix, _PRECEDING_FIELDS + _OPEN_FIELD)


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively from the start of the window.

    In the result, `from_outside` and `from_inside` indicate whether a row ends inside quotes, given the state at
    the start of the window. `was_outside` and `was_inside` indicate whether it starts inside quotes. A transition
    resets, preserves or flips the state, so any state follows from the last reset and the parity of the flips.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    is_flipped = F.col("is_flipped")
    reset_state = F.when(from_outside == from_inside, from_outside != is_flipped)
    initial_states = {"outside": False, "inside": True}
    return (
        transitions.withColumn(
            "is_flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn("sure", F.last(reset_state, ignorenulls=True).over(window))
        .withColumns(
            {
                f"from_{name}": F.coalesce("sure", F.lit(state)) != is_flipped
                for name, state in initial_states.items()
            }
        )
        .withColumns(
            {
                f"was_{name}": F.lag(f"from_{name}", 1, state).over(window)
                for name, state in initial_states.items()
            }
        )
        .drop("is_flipped", "sure")
    )


def _concatenate(
    fragments: DataFrame, record_key: Column, *group_columns: str
) -> DataFrame:
    """Concatenate each record's fragments in file order."""
    sorted_fragments = F.array_sort(
        F.collect_list(F.struct("split", "row", "starts_inside", "ends_inside", "text"))
    )
    return (
        fragments.withColumn("record", record_key)
        .groupBy(*_FILE_KEY, "record", *group_columns)
        .agg(sorted_fragments.alias("pieces"))
        .select(
            *_FILE_KEY,
            *(
                F.col("pieces")[0][name].alias(name)
                for name in ("split", "row", "starts_inside")
            ),
            F.element_at("pieces.ends_inside", -1).alias("ends_inside"),
            F.array_join("pieces.text", "\n").alias("text"),
        )
    )
