"""Per-key state machines over ordered rows, for logic that window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.operators.slicing import SLICE_COLUMN
from tillstream.operators.timeline import Timeline
from tillstream.shipping import ship_package
from tillstream.storage import materialize

_SPECULATIVE_ROUNDS = 3


@dataclass(frozen=True)
class StateMachine:
    """``step(state, *inputs)`` returns the next state: a flat tuple of plain values matching the ``state`` schema."""

    step: Callable[..., tuple]
    inputs: Sequence[str]
    state: str
    initial: tuple


def fold(timeline: Timeline, machine: StateMachine) -> Timeline:
    """Return each row's key, order and input columns with the resulting state. No other column is sent to Python."""
    ship_package(timeline.whole.sparkSession)
    keys, order_cols = timeline.keys, timeline.order
    required_cols = list(dict.fromkeys([*keys, *order_cols, *machine.inputs]))
    unsliced = _run_state_machine(
        timeline.whole.select(required_cols), keys, order_cols, machine, {}
    )
    if timeline.sliced is None:
        return Timeline(keys, order_cols, unsliced)
    sliced = materialize(timeline.sliced.select(*required_cols, SLICE_COLUMN))
    start_states = _compute_slice_start_states(sliced, keys, order_cols, machine)
    return Timeline(
        keys,
        order_cols,
        unsliced,
        _run_state_machine(
            sliced, [*keys, SLICE_COLUMN], order_cols, machine, start_states
        ),
    )


def _compute_slice_start_states(
    sliced: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    machine: StateMachine,
) -> dict[tuple, tuple]:
    """Return the start state of each hot-key slice, by key and slice. Only one state per slice is collected.

    All slices run in parallel, each from its predecessor's end state in the previous pass. This usually converges
    in two passes, because any row that resets the machine makes a slice's end state independent of its start state.
    Keys that do not converge, such as a lock that is only ever released by expiry, fall back to one sequential pass.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    end_state = F.max_by(
        F.struct(*StructType.fromDDL(machine.state).names), F.struct(*order_cols)
    )

    def propagate_end_states(states_df: DataFrame) -> dict[tuple, tuple]:
        end_states = {
            row[:-1]: tuple(row[-1])
            for row in states_df.groupBy(slice_keys).agg(end_state).collect()
        }
        return {
            curr: end_states[prev]
            for prev, curr in pairwise(sorted(end_states))
            if prev[:-1] == curr[:-1]
        }

    start_states: dict[tuple, tuple] = {}
    for _ in range(_SPECULATIVE_ROUNDS):
        previous_states, start_states = start_states, propagate_end_states(
            _run_state_machine(sliced, slice_keys, order_cols, machine, start_states)
        )
        unconverged_keys = {
            slice_id[:-1]
            for slice_id, state in start_states.items()
            if previous_states.get(slice_id, machine.initial) != state
        }
        if not unconverged_keys:
            return start_states
    unconverged_df = sliced.sparkSession.createDataFrame(
        list(unconverged_keys), sliced.select(*keys).schema
    )
    return start_states | propagate_end_states(
        _run_state_machine(
            sliced.join(F.broadcast(unconverged_df), list(keys)),
            keys,
            order_cols,
            machine,
            {},
        )
    )


def _run_state_machine(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    machine: StateMachine,
    start_states: dict[tuple, tuple],
) -> DataFrame:
    """Run the machine over each group's sorted rows from its start state, defaulting to ``machine.initial``."""
    state_schema = StructType.fromDDL(machine.state)
    state_fields = list(to_arrow_schema(state_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group, state = None, machine.initial
        for batch in batches:
            states = []
            for group, inputs in zip(
                _iter_tuples(batch, group_cols), _iter_tuples(batch, machine.inputs)
            ):
                if group != current_group:
                    current_group = group
                    state = start_states.get(group, machine.initial)
                state = machine.step(state, *inputs)
                states.append(state)
            for field, values in zip(state_fields, zip(*states)):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    sorted_df = df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return sorted_df.mapInArrow(
        process_partition, StructType([*df.schema, *state_schema])
    )


def _iter_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*[batch[name].to_pylist() for name in columns])
