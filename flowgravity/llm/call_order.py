"""Topological sort (Kahn's algorithm) of the calls in one message, as a column expression over their 1-based indices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    array_union,
    concat,
    element_at,
    exists,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it per element in array lambdas."""
    return transform(array(value), func)[0]


def _dependency_indices(calls: Column) -> Column:
    """Return, for each call, the indices of the calls in the same message that it depends on."""

    def resolve_all(ids: Column) -> Column:
        def resolve_call(call: Column) -> Column:
            return array_remove(
                transform(
                    call["after"],
                    lambda dep_id: array_position(ids, dep_id).cast("int"),
                ),
                0,
            )

        return transform(calls, resolve_call)

    return _bind_once(calls["id"], resolve_all)


def _dependent_indices(needs: Column, indices: Column) -> Column:
    """Return, for each call, the indices of the calls that depend on it."""

    def build_edges(index: Column) -> Column:
        return transform(
            element_at(needs, index),
            lambda dep: struct(dep.alias("need"), index.alias("by")),
        )

    def group_by_dependency(edges: Column) -> Column:
        def get_dependents(index: Column) -> Column:
            count = size(edges["need"]) - size(array_remove(edges["need"], index))
            return F.slice(
                edges["by"],
                greatest(array_position(edges["need"], index), lit(1)),
                count,
            )

        return transform(indices, get_dependents)

    sorted_edges = sort_array(flatten(transform(indices, build_edges)))
    return _bind_once(
        _bind_once(
            sorted_edges,
            lambda edges: struct(edges["need"].alias("need"), edges["by"].alias("by")),
        ),
        group_by_dependency,
    )


def _topological_order(needs: Column) -> Column:
    indices = sequence(lit(1), size(needs))

    def decrement_in_degree(state: Column, index: Column) -> Column:
        in_degrees = state["waiting"]
        remaining = element_at(state["waiting"], index) - 1
        decremented = concat(
            F.slice(in_degrees, 1, index - 1),
            array(remaining),
            F.slice(in_degrees, index + 1, size(in_degrees)),
        )
        enqueued_state = state.withField("queue", concat(state["queue"], array(index)))
        return when(remaining == 0, enqueued_state).otherwise(
            state.withField("waiting", decremented)
        )

    def traverse(dependents: Column) -> Column:
        def visit(state: Column, step: Column) -> Column:
            next_state = aggregate(
                element_at(dependents, element_at(state["queue"], step)),
                state,
                decrement_in_degree,
            )
            return when(step <= size(state["queue"]), next_state).otherwise(state)

        roots = F.filter(indices, lambda index: size(element_at(needs, index)) == 0)
        initial_state = struct(
            roots.alias("queue"),
            transform(needs, lambda deps: size(deps)).alias("waiting"),
        )
        return array_union(aggregate(indices, initial_state, visit)["queue"], indices)

    return _bind_once(_dependent_indices(needs, indices), traverse)


def sort_by_dependencies(calls: Column) -> Column:
    """Sort an array of structs with ``id`` and ``after`` fields so that each call follows its dependencies.

    Calls without dependencies come first, in their original order. Every other call is enqueued once its last
    dependency has been visited. Calls in or downstream of a cycle come last, in their original order. The remaining
    in-degree of each call is tracked, so every dependency edge is visited once.
    """
    order = _bind_once(_dependency_indices(calls), _topological_order)
    sorted_calls = transform(order, lambda index: element_at(calls, index))
    return when(
        exists(calls, lambda call: size(call["after"]) > 0), sorted_calls
    ).otherwise(calls)
