"""The package is not installed on executors, so every test also checks its task closures."""

from io import BytesIO
from types import FunctionType, ModuleType

import pytest
from pyspark import cloudpickle
from pyspark.sql import GroupedData
from pyspark.sql.classic.dataframe import DataFrame


class PackageRejectingPickler(cloudpickle.CloudPickler):
    """Pickler that rejects any object an executor would have to import from the package."""

    def persistent_id(self, value: object) -> None:
        if isinstance(value, FunctionType | ModuleType | type):
            module = (
                value.__name__ if isinstance(value, ModuleType) else value.__module__
            )
            by_value_prefixes = tuple(
                f"{name}." for name in cloudpickle.list_registry_pickle_by_value()
            )
            if f"{module}.".startswith("homeledger."):
                assert f"{module}.".startswith(
                    by_value_prefixes
                ), f"A task would import {value!r}"


@pytest.fixture(autouse=True)
def tasks_need_no_package(monkeypatch) -> None:
    def with_pickle_check(method):
        def wrapper(self, func, *args, **kwargs):
            PackageRejectingPickler(BytesIO()).dump(func)
            return method(self, func, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "mapInArrow", with_pickle_check(DataFrame.mapInArrow)
    )
    monkeypatch.setattr(
        GroupedData, "applyInArrow", with_pickle_check(GroupedData.applyInArrow)
    )
