"""Bus reliability analytics on Spark, built from snapshots of a prediction-only feed."""

from kerbside.models.catalog import Models
from kerbside.session import build_session
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import Table

__all__ = ["Inputs", "Models", "Table", "build_session"]
