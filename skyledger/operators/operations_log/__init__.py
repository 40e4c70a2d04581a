"""Apply position reports and service requests with the same result as processing them serially in arrival order.

Events are ordered by arrival time, then reports before requests, then id. State belongs either to an airliner
(its flights and status) or to an airport (its controllers and airstrips), so events are routed to one state
machine per airliner and one per airport, and all state machines run in parallel.

The two kinds of state machine depend on each other. An airliner's state machine sends flight events to airports
and needs to know whether they grant its requests, so it assumes the likely response. The airport state machines
then compute the actual responses, and both rerun until no assumption is contradicted. A response depends only on
earlier events, so each iteration permanently corrects the earliest wrong assumptions. Requests made redundant by
an assumed grant are still sent to their airport as speculative *trials*, so one iteration corrects all the
assumptions however often a denied request is retried. Later iterations rerun only state machines with changed input.

``inputs`` prepares the state machines' input with joins and windows, and ``thinning`` filters out most reports.
``shortcuts`` resolves airstrip statuses and most controller requests for departed flights without an airport
state machine. ``stretch`` runs the state machines, labels all reports in parallel from their output records, and
converts those records into tables.
"""
