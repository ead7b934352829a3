-- uses: build_price_panel, align_episodes
SELECT p.trading_date, p.company_ticker, p.company_name, p.otc, p.company_price,
       p.company_price_to_book, p.company_market_cap, p.index_name, p.index_price, p.country,
       a.conflict_id, a.conflict_episode_id, a.zero_episode, a.official_start, a.start_date3,
       a.start_prec3, a.difference_dates, a.high_intensity_start, a.type_start_international,
       a.location, a.side_a, a.side_b, a.territory_name, a.region, a.version
FROM build_price_panel p
LEFT JOIN align_episodes a ON p.trading_date = a.start_trading_date AND p.country = a.country
