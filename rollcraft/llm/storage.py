"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from ..session import stored

__all__ = ["stored"]
