"""The crypto data mart: minute prices, coin listings and tweets, loaded into three fact and five dimension tables."""
