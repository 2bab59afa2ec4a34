"""Fault injection helpers."""

from tagtrail.sources.topics import FolderTopic


class FailingTopic(FolderTopic):
    """A topic that raises OSError on every append."""

    def append(self, records, commit):
        raise OSError("disk full")
