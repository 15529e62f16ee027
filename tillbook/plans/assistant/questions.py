"""Parse chat questions into requests, using conversation context, the account's site names and item names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_empty, make_struct
from tillbook.functions.clock import utc_date
from tillbook.functions.menu_text import MINOR_WORDS
from tillbook.operators.ranking import with_row_number
from tillbook.operators.rows import with_columns_evaluated_once, repartition_if_small
from tillbook.plans.assistant import wording
from tillbook.plans.chat.conversations import MAX_CONTEXT_MESSAGES
from tillbook.plans.chat.intake import MESSAGE_ORDER
from tillbook.sources.folders import checkpoint, stage

_TURN_KEY = ["conversation_id", "turn_no"]


def dish_name(item_name: Column | str) -> Column:
    """Lowercase an item name and strip its size suffix."""
    return F.trim(F.substring_index(F.lower(item_name), " (", 1))


def _dish_aliases(item_name: str) -> Column:
    """An item's dish name and its endings: 'Smoky Prawn Skillet (Large)' is also a 'prawn skillet'."""
    suffix_pattern = rf" (?!(?:{'|'.join(MINOR_WORDS)}) )(?=(\S+ .+))"
    suffixes = F.regexp_extract_all(dish_name(item_name), F.lit(suffix_pattern), 1)
    return F.array_prepend(suffixes, dish_name(item_name))


def _build_entity_lookup(locations: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build a lookup of each site or dish ``name``, its normalized ``phrase`` and, for sites, its ``owner``.

    Dishes named only with words from the parser's vocabulary, such as 'Toast', are excluded and can't be matched by name.
    """
    sites = locations.select(
        F.lower(F.trim("name")).alias("name"), F.col("account_id").alias("owner")
    )
    dishes = (
        order_items.select("item_name")
        .distinct()
        .select(F.explode(_dish_aliases("item_name")), F.lit(None))
    )
    entities = (
        sites.union(dishes)
        .distinct()
        .withColumn("phrase", wording.normalize_text("name"))
    )
    is_distinctive = F.col("owner").isNotNull() | (
        F.size(wording.extract_phrases("phrase", "unread")) > 0
    )
    return checkpoint(
        with_columns_evaluated_once(
            entities, usable=is_distinctive & (F.col("phrase") != "")
        ).filter("usable")
    )


def _match_entities(questions: DataFrame, entity_lookup: DataFrame) -> DataFrame:
    """Join each question's n-grams to the entity lookup and return the matched ``names``, longest first."""

    def build_ngrams_at(_: Column, start: Column) -> Column:
        return F.transform(
            "name_sizes",
            lambda size: F.array_join(F.slice("words", start + 1, size), " "),
        )

    ngram_sizes = entity_lookup.agg(
        F.collect_set(F.size(F.split("phrase", " ")))
    ).scalar()
    ngrams = with_columns_evaluated_once(
        questions, words=F.split("text", " ")
    ).withColumn("name_sizes", ngram_sizes)
    ngrams = ngrams.withColumn(
        "phrase",
        F.explode(F.array_distinct(F.flatten(F.transform("words", build_ngrams_at)))),
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode fan-out, so it might broadcast the n-grams.
    matches = ngrams.select("message_id", "account_id", "phrase").join(
        entity_lookup.hint("merge"), "phrase"
    )
    is_site = F.col("owner").isNotNull()
    entity = make_struct(
        length=F.length("phrase"),
        is_site=is_site,
        phrase=F.col("phrase"),
        name=F.col("name"),
    )
    account_matches = matches.filter(~is_site | (F.col("owner") == F.col("account_id")))
    return account_matches.groupBy("message_id").agg(
        F.sort_array(F.collect_set(entity), asc=False).alias("names")
    )


def _mask_entity_names(text: Column, entities: Column) -> Column:
    """Replace entity names with a placeholder and return the masked ``text`` with the matched ``sites`` and ``dishes``.

    Names that only occur inside a longer name are ignored.
    """

    def mask_entity(state: Column, entity: Column) -> Column:
        phrase = F.format_string(" %s ", entity["phrase"])
        matched_name = F.when(state["text"].contains(phrase), entity["name"])
        return make_struct(
            text=F.replace(
                state["text"], phrase, F.lit(f" {wording.ENTITY_PLACEHOLDER} ")
            ),
            sites=F.array_compact(
                F.array_append(state["sites"], F.when(entity["is_site"], matched_name))
            ),
            dishes=F.array_compact(
                F.array_append(
                    state["dishes"], F.when(~entity["is_site"], matched_name)
                )
            ),
        )

    empty_array = F.array().cast("array<string>")
    initial_state = make_struct(
        text=F.format_string(" %s ", text), sites=empty_array, dishes=empty_array
    )
    return F.ifnull(F.aggregate(entities, initial_state, mask_entity), initial_state)


def _parse_standalone_requests(
    questions: DataFrame, entity_lookup: DataFrame
) -> DataFrame:
    """Parse each question without conversation context.

    Adds the parsed request (``own``), the unrecognized words (``unread``), and the ``follows`` and ``thanks`` flags.
    """
    text, masked, phrases, request = map(F.col, ("text", "marked", "said", "asked"))
    df = repartition_if_small(
        stage(
            questions.join(
                _match_entities(questions, entity_lookup), "message_id", "left"
            )
        )
    )
    df = with_columns_evaluated_once(
        df, marked=_mask_entity_names(text, F.col("names"))
    )
    df = with_columns_evaluated_once(
        df, said=wording.extract_all_phrases(masked["text"])
    )
    df = with_columns_evaluated_once(
        df,
        asked=wording.parse_request(
            text, phrases, masked["sites"], masked["dishes"], utc_date("created_at")
        ),
    )
    is_empty_request = F.to_json(request, {"ignoreNullFields": "true"}).eqNullSafe("{}")
    return df.select(
        *questions.drop("text").columns,
        F.when(~is_empty_request, request).alias("own"),
        phrases["unread"].alias("unread"),
        wording.is_follow_up(text).alias("follows"),
        (is_empty_request & wording.contains_thanks(text)).alias("thanks"),
    )


def _apply_conversation_context(parsed_questions: DataFrame) -> DataFrame:
    """Merge each follow-up into the request accumulated from earlier questions in the assistant's context window."""
    turn = F.col("turn_no")
    request_schema = parsed_questions.schema["own"].dataType

    def merge_request(previous: Column, question: Column) -> Column:
        current = question["own"]
        merged = make_struct(
            **{
                name: F.ifnull(current[name], previous[name])
                for name in request_schema.names
            }
        )
        return F.when(~question["follows"], current).when(
            previous.isNotNull() & current.isNotNull(), merged
        )

    context_questions = parsed_questions.filter(~F.col("thanks")).select(
        "conversation_id",
        F.explode(F.sequence(turn, turn + MAX_CONTEXT_MESSAGES - 1)).alias("turn_no"),
        make_struct(asked_at=turn, follows=F.col("follows"), own=F.col("own")).alias(
            "question"
        ),
    )
    accumulated_request = F.aggregate(
        F.sort_array(F.collect_list("question")),
        F.lit(None).cast(request_schema),
        merge_request,
    )
    contexts = context_questions.groupBy(*_TURN_KEY).agg(
        accumulated_request.alias("request")
    )
    request = F.when(~F.col("thanks"), F.col("request"))
    return (
        parsed_questions.join(contexts, _TURN_KEY, "left")
        .withColumn("request", request)
        .drop("turn_no", "own", "follows")
    )


def parse_questions(
    messages: DataFrame, locations: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return each 'user' message with its ``request``, unrecognized words that block it (``unread``) and a ``thanks`` flag.

    A follow-up such as "same again, but only card payments" inherits unspecified fields from earlier questions.
    Sites that belong to another account are treated as nonexistent.
    """
    turns = with_row_number(
        messages, MESSAGE_ORDER, "turn_no", within="conversation_id"
    ).filter(F.col("role") == "user")
    questions = turns.withColumn(
        "text", wording.normalize_text(null_to_empty("content"))
    ).drop("content", "role")
    return _apply_conversation_context(
        stage(
            _parse_standalone_requests(
                repartition_if_small(stage(questions)),
                _build_entity_lookup(locations, order_items),
            )
        )
    )
