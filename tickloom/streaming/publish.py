"""Publish responses to the topic as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.feed.responses import CoinSelection, validate_responses
from tickloom.jobs.publishing import build_poll_messages, verdict_counts
from tickloom.sources.topic import Topic
from tickloom.streaming.runner import DEFAULT_TRIGGER, start_stream


def start_publishing(
    responses: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    selection: CoinSelection = CoinSelection(),
) -> StreamingQuery:
    """Publish one message per accepted response, containing the coins that match ``selection``.

    Each batch's progress report includes response counts by verdict, in the observed metrics named ``verdicts``.
    """
    validated = validate_responses(responses).observe("verdicts", *verdict_counts())
    return start_stream(
        topic.publisher(build_poll_messages(validated, selection)), checkpoint, trigger
    )
