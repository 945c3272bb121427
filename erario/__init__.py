"""Spark pipelines that turn raw municipal spending and revenue exports into published KPIs."""

from erario.session import build_session
from erario.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
