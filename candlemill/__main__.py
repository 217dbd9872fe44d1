from candlemill.cli import main

main()
