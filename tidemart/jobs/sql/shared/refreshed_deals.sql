WITH source AS {all_deal_rows} FROM {staged_deals}
