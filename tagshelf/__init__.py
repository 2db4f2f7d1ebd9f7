"""Curation analytics for an app store whose editors attach tags to apps."""

from tagshelf.config import Rules, use_rules
from tagshelf.sources.inputs import Inputs
from tagshelf.sources.warehouse import Warehouse

__all__ = ["Inputs", "Rules", "Warehouse", "use_rules"]
