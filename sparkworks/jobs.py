"""The named jobs of the library, by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkworks.plans import mail, patrons, posts, ratings, recommender, reviews, social
from sparkworks.streaming import posts as post_streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # ratings and films
    "load_ratings": ratings.load_ratings_job,
    "latest_ratings": ratings.latest_ratings,
    "rating_load_history": ratings.rating_load_history,
    "user_top_rated": ratings.user_top_rated,
    "most_rated_movies": ratings.most_rated_movies,
    "movie_rating_summary": ratings.movie_rating_summary,
    "genre_rating_stats": ratings.genre_rating_stats,
    "ratings_of_user": ratings.ratings_of_user,
    "rated_items_per_user": ratings.rated_items_per_user,
    "rating_overview": ratings.rating_overview,
    "movies_by_decade": ratings.movies_by_decade,
    "baseline_rating_error": ratings.baseline_rating_error,
    "popularity_map_at_k": ratings.popularity_map_at_k,
    "popularity_mean_average_precision": ratings.popularity_mean_average_precision,
    "rating_holdout_splits": ratings.rating_holdout_splits,
    "rating_kfold_splits": ratings.rating_kfold_splits,
    "rating_holdout_splits_second": ratings.rating_holdout_splits_second,
    "rating_partition_profile": ratings.rating_partition_profile,
    "genre_taste_by_occupation": ratings.genre_taste_by_occupation,
    # reviews and lexicon
    "parse_labeled_reviews": reviews.parse_labeled_reviews,
    "frequent_words": reviews.frequent_words,
    "clean_review_text": reviews.clean_review_text,
    "mask_review_contacts": reviews.mask_review_contacts,
    "review_content_tokens": reviews.review_content_tokens,
    "review_term_frequencies": reviews.review_term_frequencies,
    "review_tfidf": reviews.review_tfidf,
    "review_tfidf_l2": reviews.review_tfidf_l2,
    "review_hashed_features": reviews.review_hashed_features,
    "review_lemmas": reviews.review_lemmas,
    "derive_word_forms": reviews.derive_word_forms,
    "learn_opinion_words": reviews.learn_opinion_words,
    "load_lexicon": reviews.load_lexicon,
    "review_lexicon_sentiment": reviews.review_lexicon_sentiment,
    "lexicon_confusion_matrix": reviews.lexicon_confusion_matrix,
    "lexicon_classifier_metrics": reviews.lexicon_classifier_metrics,
    "sample_reviews": reviews.sample_reviews,
    "split_reviews": reviews.split_reviews,
    "review_classifier": reviews.review_classifier,
    "review_classifier_bayes": reviews.review_classifier_bayes,
    "review_classifier_svm": reviews.review_classifier_svm,
    "lexicon_coverage": reviews.lexicon_coverage,
    "review_classifier_cleaned": reviews.review_classifier_cleaned,
    "review_model_selection": reviews.review_model_selection,
    # mail
    "parse_mail_vectors": mail.parse_mail_vectors,
    "spam_nb_parameters": mail.spam_nb_parameters,
    "spam_nb_scores": mail.spam_nb_scores,
    "spam_naive_bayes": mail.spam_naive_bayes,
    "spam_filter_thresholds": mail.spam_filter_thresholds,
    # ledger
    "net_sales": patrons.net_sales,
    "patrons_in_state": patrons.patrons_in_state,
    "patron_state_report": patrons.patron_state_report,
    # follow graph
    "follow_triplets": social.follow_triplets,
    "heavy_follows": social.heavy_follows,
    "older_accounts": social.older_accounts,
    "adult_subgraph_edges": social.adult_subgraph_edges,
    "account_components": social.account_components,
    "adult_components": social.adult_components,
    "follower_weight_totals": social.follower_weight_totals,
    "graph_vertices": social.graph_vertices,
    "one_way_follows": social.one_way_follows,
    "mutual_follows": social.mutual_follows,
    "social_graph_report": social.social_graph_report,
    "balanced_accounts": social.balanced_accounts,
    "account_influence": social.account_influence,
    "follow_suggestions": social.follow_suggestions,
    "follow_distance": social.follow_distance,
    "account_circles": social.account_circles,
    # post feed
    "post_tokens": posts.post_tokens,
    "index_posts": posts.index_posts,
    "account_sentiment_summary": posts.account_sentiment_summary,
    "hashtag_trends": posts.hashtag_trends,
    "ingest_posts_stream": post_streams.ingest_posts_stream,
    "post_keyword_filter": post_streams.post_keyword_filter,
    "post_sentiment_stream": post_streams.post_sentiment_stream,
    "post_window_stats": post_streams.post_window_stats,
    "post_batch_counts": post_streams.post_batch_counts,
    "post_feed_monitor": post_streams.post_feed_monitor,
    "classify_posts_stream": post_streams.classify_posts_stream,
    "film_buzz": post_streams.film_buzz,
    # recommendations
    "als_factors": recommender.als_factors,
    "predict_ratings": recommender.predict_ratings,
    "holdout_rating_error": recommender.holdout_rating_error,
    "recommend_for_user": recommender.recommend_for_user,
    "similar_movies": recommender.similar_movies,
    "recommend_for_all": recommender.recommend_for_all,
    "movie_recommender": recommender.movie_recommender,
    "als_mean_average_precision": recommender.als_mean_average_precision,
    "rating_kfold_error": recommender.rating_kfold_error,
    "recommender_tuning": recommender.recommender_tuning,
    "recommender_holdout_ranking": recommender.recommender_holdout_ranking,
}
