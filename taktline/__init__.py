"""Assembly-line analytics on Spark: loading, costing, reporting and defect-risk models."""

from taktline.session import create_session
from taktline.settings import Settings
from taktline.sources.plant import Plant
from taktline.sources.workspace import Workspace

__all__ = ["Plant", "Settings", "Workspace", "create_session"]
