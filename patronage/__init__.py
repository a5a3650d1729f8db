"""Customer analytics for an online marketplace, as Spark jobs and DataFrame operators."""

from patronage.models.marketplace import Marketplace
from patronage.session import build_session
from patronage.sources.namespace import Namespace

__all__ = ["Marketplace", "Namespace", "build_session"]
