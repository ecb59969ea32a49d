"""Uptime and idle time of each deployment's services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import micros_between
from tickloom.operators.runs import ACTIVE_STATES, STARTING
from tickloom.operators.timeline import Timeline, nearest_non_null

# The services started by a run.
SERVICES = ("broker", "lander", "stream-lead", "stream-worker")

_WRITE_ORDER = ("updated_at", "update_id")


def uptime_by_service(
    updates: DataFrame, services: Sequence[str] = SERVICES
) -> DataFrame:
    """Compute the start count, uptime, idle time and ``still_on`` flag per deployment and service.

    A STARTING update starts all services, and a service stops only when listed in ``stopped_services``,
    so a failed start leaves them running. A service is idle while it is running and the
    deployment's latest state is not active. Durations are measured up to the journal's last update.

    A start adds the time remaining until that last update, and a stop subtracts it. Each update
    therefore needs only the previous state, not the next update's timestamp.
    """
    if not services:
        raise ValueError("name at least one service")
    is_starting = F.col("run_state") == STARTING
    is_active = F.col("run_state").isin(*ACTIVE_STATES)
    service_by_column = {
        f"was_on_{index}": service
        for index, service in enumerate(dict.fromkeys(services))
    }

    def get_new_state(service: Column) -> Column:
        return F.when(F.array_contains("stopped_services", service), False).when(
            is_starting, True
        )

    events = updates.select(
        "deployment_id", *_WRITE_ORDER, "run_state", "stopped_services"
    )
    state_aggs = {
        name: nearest_non_null(get_new_state(F.lit(service)))
        for name, service in service_by_column.items()
    }
    previous_states = F.map_from_arrays(
        F.lit(list(service_by_column.values())), F.array(*service_by_column)
    )
    transitions = (
        Timeline.fit(events, ["deployment_id"], _WRITE_ORDER)
        .before(events.distinct(), was_busy=nearest_non_null(is_active), **state_aggs)
        .fillna(False, ["was_busy", *service_by_column])
        .select("*", F.explode(previous_states).alias("service", "was_on"))
    )

    was_on = F.col("was_on")
    was_busy = F.col("was_busy")
    is_on = F.coalesce(get_new_state(F.col("service")), was_on)
    is_busy = F.coalesce(is_active, was_busy)
    delta_columns = {
        "on_change": is_on.cast("int") - was_on.cast("int"),
        "idle_change": (is_on & ~is_busy).cast("int")
        - (was_on & ~was_busy).cast("int"),
        "time_left": micros_between(
            "updated_at", updates.agg(F.max("updated_at")).scalar()
        ),
    }
    return (
        transitions.withColumns(delta_columns)
        .groupBy("deployment_id", "service")
        .agg(
            F.count_if(is_starting & ~was_on).alias("start_count"),
            F.sum(F.col("on_change") * F.col("time_left")).alias("on_us"),
            F.sum(F.col("idle_change") * F.col("time_left")).alias("idle_us"),
            (F.sum("on_change") > 0).alias("still_on"),
        )
    )
