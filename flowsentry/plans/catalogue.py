"""Registry of all predefined queries, keyed by name."""

import inspect

from flowsentry.plans import (
    audit,
    captures,
    detections,
    flows,
    requests,
    runs,
    saved_model,
    training,
)

QUERIES = {
    name: function
    for module in (
        audit,
        captures,
        detections,
        flows,
        requests,
        runs,
        saved_model,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
