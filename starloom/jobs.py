"""Registry of CLI jobs, grouped by category."""

from starloom.plans.exports.consolidate import event_csv_consolidate
from starloom.plans.exports.lookups import (
    event_query_tables_load,
    lookup_session_item,
    lookup_song_listeners,
    lookup_user_session,
)
from starloom.plans.listening.audience import (
    active_users_rolling,
    approx_listeners,
    upgrade_funnel,
    weekly_retention,
)
from starloom.plans.listening.catalog import (
    artist_identity_groups,
    catalog_near_matches,
)
from starloom.plans.listening.charts import (
    approx_heavy_songs,
    artist_monthly_plays,
    plays_time_cube,
    top_songs_weekly,
)
from starloom.plans.listening.sessions import (
    next_song_transitions,
    session_summary,
    similar_artists,
    song_flow_rank,
)
from starloom.plans.markets.risk import (
    approx_volume_quantiles,
    pair_return_correlation,
    price_daily_volatility,
    price_max_drawdown,
)
from starloom.plans.markets.series import (
    price_daily_candles,
    price_hourly_filled,
    price_moving_average,
)
from starloom.plans.markets.shares import coin_market_share_daily
from starloom.plans.mart.daily import mart_daily_refresh, mart_refresh
from starloom.plans.mart.listings import (
    coin_listing_ingest,
    coins_priced_100_up,
    top_ranked_coins_dim,
    top_ranked_price_range,
)
from starloom.plans.mart.load import crypto_mart_load
from starloom.plans.mart.overview import coin_overview_publish
from starloom.plans.mart.prices import (
    bitcoin_price_history,
    price_fact_load,
    price_history_prepare,
    price_history_preview,
    price_time_dim,
)
from starloom.plans.mart.stored import mart_query, mart_table_previews
from starloom.plans.mart.tweets import tweet_ingest, tweet_users_dim, user_sentiment_dim
from starloom.plans.models.price_range import price_range_forecast
from starloom.plans.models.propensity import upgrade_propensity
from starloom.plans.models.recommendations import artist_recommendations
from starloom.plans.models.segments import listener_segments
from starloom.plans.models.sentiment import (
    tweet_sentiment_model,
    tweet_sentiment_rescore,
)
from starloom.plans.quality.declared import (
    dq_column_widths,
    dq_foreign_keys,
    dq_not_null_quarantine,
    dq_null_gate,
    dq_primary_keys,
)
from starloom.plans.quality.delivery import dq_log_delivery, dq_price_bars
from starloom.plans.quality.stored import mart_audit, warehouse_audit
from starloom.plans.social.coins import sentiment_vs_price, tweet_price_as_of
from starloom.plans.social.search import (
    top_authors_per_term,
    tweet_term_cap,
    tweet_term_match,
)
from starloom.plans.social.sentiment import (
    sentiment_by_term_day,
    tweet_sentiment_external_model,
    tweet_sentiment_lexicon,
)
from starloom.plans.staging.compaction import music_feeds_compact
from starloom.plans.staging.documents import (
    stage_log_json,
    stage_log_rejects,
    stage_song_json,
)
from starloom.plans.staging.folders import stage_log_folder, stage_price_csv
from starloom.plans.staging.landing import landing_file_inventory, log_schema_discovery
from starloom.plans.staging.responses import stage_responses
from starloom.plans.star.backfill import star_hourly_backfill
from starloom.plans.star.backlog import raw_backlog_load
from starloom.plans.star.dimensions import (
    artists_distinct_load,
    artists_insert_first_wins,
    songs_artists_colocated,
    time_dim,
    user_level_history,
    users_distinct_dim,
    users_upsert_latest_level,
)
from starloom.plans.star.drills import (
    artists_reload_modes,
    lake_month_reload,
    songplays_late_catalog_repair,
    stage_run_month,
    star_upsert_resume,
    warehouse_rebuild,
)
from starloom.plans.star.lake import lake_catalog_load, lake_plays_load, star_lake_load
from starloom.plans.star.matching import (
    catalog_match_rates,
    songplays_whole_second_match,
)
from starloom.plans.star.reconcile import warehouse_lake_reconcile
from starloom.plans.star.scheduled import star_gated_load, time_dim_from_fact
from starloom.plans.star.upsert import (
    keyed_star_query,
    song_id_lookup,
    songplays_repair,
    star_upsert_load,
)
from starloom.plans.star.warehouse import (
    star_table_previews,
    star_warehouse_load,
    warehouse_query,
    warehouse_reset,
    warehouse_session_plays,
    warehouse_user_profiles,
)
from starloom.streaming.crypto import stream_price_candles, stream_tweet_latest
from starloom.streaming.listening import stream_hourly_plays, stream_listening_spells
from starloom.streaming.star import stream_songplays_load, stream_users_upsert

JOBS_BY_CATEGORY = {
    "Staging": (
        stage_log_json,
        stage_log_rejects,
        stage_song_json,
        stage_log_folder,
        stage_price_csv,
        stage_responses,
        landing_file_inventory,
        log_schema_discovery,
        music_feeds_compact,
    ),
    "Loads of the music star": (
        star_upsert_load,
        raw_backlog_load,
        songplays_repair,
        star_warehouse_load,
        warehouse_reset,
        star_lake_load,
        lake_catalog_load,
        lake_plays_load,
        star_gated_load,
        star_hourly_backfill,
    ),
    "Dimensions of the music star": (
        users_upsert_latest_level,
        users_distinct_dim,
        user_level_history,
        artists_insert_first_wins,
        artists_distinct_load,
        songs_artists_colocated,
        time_dim,
        time_dim_from_fact,
    ),
    "Questions to the music star": (
        warehouse_query,
        warehouse_session_plays,
        warehouse_user_profiles,
        star_table_previews,
        keyed_star_query,
        song_id_lookup,
        songplays_whole_second_match,
        catalog_match_rates,
    ),
    "Drills": (
        star_upsert_resume,
        songplays_late_catalog_repair,
        mart_daily_refresh,
        warehouse_rebuild,
        stage_run_month,
        lake_month_reload,
        artists_reload_modes,
    ),
    "CSV exports and lookups": (
        event_csv_consolidate,
        event_query_tables_load,
        lookup_session_item,
        lookup_user_session,
        lookup_song_listeners,
    ),
    "The crypto mart": (
        price_history_prepare,
        coin_listing_ingest,
        tweet_ingest,
        crypto_mart_load,
        mart_refresh,
        coin_overview_publish,
        price_fact_load,
        bitcoin_price_history,
        price_time_dim,
        top_ranked_coins_dim,
        tweet_users_dim,
        user_sentiment_dim,
    ),
    "Questions to the crypto mart": (
        mart_query,
        mart_table_previews,
        coins_priced_100_up,
        top_ranked_price_range,
        price_history_preview,
    ),
    "Data quality": (
        dq_null_gate,
        dq_not_null_quarantine,
        dq_primary_keys,
        dq_foreign_keys,
        dq_column_widths,
        dq_price_bars,
        dq_log_delivery,
        warehouse_audit,
        mart_audit,
        warehouse_lake_reconcile,
    ),
    "Listening reports": (
        upgrade_funnel,
        weekly_retention,
        active_users_rolling,
        approx_listeners,
        catalog_near_matches,
        artist_identity_groups,
        top_songs_weekly,
        plays_time_cube,
        artist_monthly_plays,
        approx_heavy_songs,
        session_summary,
        next_song_transitions,
        similar_artists,
        song_flow_rank,
    ),
    "Market reports": (
        price_daily_volatility,
        price_max_drawdown,
        pair_return_correlation,
        approx_volume_quantiles,
        price_daily_candles,
        price_moving_average,
        price_hourly_filled,
        coin_market_share_daily,
    ),
    "Tweet reports": (
        sentiment_vs_price,
        tweet_price_as_of,
        tweet_term_match,
        tweet_term_cap,
        top_authors_per_term,
        tweet_sentiment_lexicon,
        tweet_sentiment_external_model,
        sentiment_by_term_day,
    ),
    "Models": (
        price_range_forecast,
        upgrade_propensity,
        artist_recommendations,
        listener_segments,
        tweet_sentiment_model,
        tweet_sentiment_rescore,
    ),
    "Streams": (
        stream_price_candles,
        stream_tweet_latest,
        stream_hourly_plays,
        stream_listening_spells,
        stream_songplays_load,
        stream_users_upsert,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
