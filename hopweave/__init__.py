"""Graph analytics over ordinary tables and streams, as plain Spark DataFrame jobs."""

from hopweave.graph.declaration import load_graph
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.session import build_session
from hopweave.sinks.store import TableStore

__all__ = ["Match", "PropertyGraph", "TableStore", "build_session", "load_graph"]
