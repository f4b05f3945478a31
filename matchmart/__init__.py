"""Load raw football match exports into a star schema and analyse it with Spark."""

from matchmart.model import Model
from matchmart.scratch import scratch_scope
from matchmart.session import build_session
from matchmart.sources.store import open_model

__all__ = ["Model", "build_session", "open_model", "scratch_scope"]
