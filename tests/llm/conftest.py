import pytest

from spotgrid import workspace


@pytest.fixture
def storage(spark, tmp_path, monkeypatch):
    """Isolate a test's intermediate tables, since other sessions share the default folder."""
    workspace.shared_folder(
        spark
    )  # Checkpoints still need the session's checkpoint directory.
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "storage"))
    return tmp_path / "storage"
