"""Helpers for iterative DataFrame algorithms.

State is checkpointed to keep query plans small and limit recomputation after an executor is lost.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from offblock.scratch import IterationCheckpointer

Step = Callable[[DataFrame], DataFrame]

_CHECKPOINT_INTERVAL = 5


def run_iterations(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Apply ``step`` a fixed number of times. The step should reference its input only once."""
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            state = checkpointer.advance(state)
    return state


def iterate_until_converged(state: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` until no row is flagged as ``changed``, with no iteration limit."""
    checkpointer = IterationCheckpointer()
    while True:
        state = checkpointer.advance(step(state))
        if state.filter("changed").isEmpty():
            return state.drop("changed")
